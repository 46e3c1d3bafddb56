-- uses: arrivals_without_nan, cleaned_airports, distinct_cities, race_counts, city_locations
WITH addressed AS (
    SELECT * EXCLUDE (occup, entdepu, insnum) FROM arrivals_without_nan WHERE i94addr IS NOT NULL
),
counts AS (
    SELECT 'arrivals' AS dataset, count(*) AS total_rows, count(COLUMNS(*)) FROM addressed
    UNION ALL BY NAME SELECT 'airports' AS dataset, count(*) AS total_rows, count(COLUMNS(*)) FROM cleaned_airports
    UNION ALL BY NAME SELECT 'cities' AS dataset, count(*) AS total_rows, count(COLUMNS(*)) FROM distinct_cities
    UNION ALL BY NAME SELECT 'races' AS dataset, count(*) AS total_rows, count(COLUMNS(*)) FROM race_counts
    UNION ALL BY NAME SELECT 'locations' AS dataset, count(*) AS total_rows, count(COLUMNS(*)) FROM city_locations
)
SELECT dataset, name AS column_name, total_rows, value AS present_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, total_rows)))

-- uses: judged_arrivals, staged_arrivals, fact_days, judged_airports, judged_populations
-- uses: cleaned_countries, cleaned_visas
SELECT *, CASE WHEN checked_column IS NOT NULL THEN loaded_rows > 0 END AS passed
FROM (
    SELECT
        'staging_immigration' AS table_name, count(*) FILTER (len(breaches) = 0) AS loaded_rows,
        count(*) FILTER (len(breaches) > 0) AS rejected_rows, NULL AS checked_column
    FROM judged_arrivals
    UNION ALL SELECT 'immigration', count(*), 0, 'cicid' FROM staged_arrivals
    UNION ALL SELECT 'time', count(*), 0, 'start_time' FROM fact_days
    UNION ALL SELECT 'airportus', count(*) FILTER (len(breaches) = 0), count(*) FILTER (len(breaches) > 0), 'iata_code'
    FROM judged_airports
    UNION ALL SELECT 'population', count(*) FILTER (len(breaches) = 0), count(*) FILTER (len(breaches) > 0), 'statecode'
    FROM judged_populations
    UNION ALL SELECT 'country', count(*) FILTER (accepted), count(*) FILTER (NOT accepted), NULL FROM cleaned_countries
    UNION ALL SELECT 'visa', count(*) FILTER (accepted), count(*) FILTER (NOT accepted), NULL FROM cleaned_visas
)

-- uses: fact_days, airport_dimension, population_dimension, country_dimension, visa_dimension
SELECT 'time' AS table_name, count(*) AS row_count, 6 * count(*) AS filled_cells FROM fact_days
UNION ALL SELECT 'airportus', count(*), 7 * count(*) + count(elevation_ft) + count(gps_code) + count(local_code)
FROM airport_dimension
UNION ALL SELECT 'population', count(*), 11 * count(*) FROM population_dimension
UNION ALL SELECT 'country', count(*), 3 * count(*) FROM country_dimension
UNION ALL SELECT 'visa', count(*), 3 * count(*) FROM visa_dimension

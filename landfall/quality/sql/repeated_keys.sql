-- uses: staged_arrivals, fact_days, population_dimension, airport_dimension, country_dimension, visa_dimension
WITH keyed (table_name, key_1, key_2, key_3, content) AS (
    SELECT 'immigration', i94yr::VARCHAR, i94mon::VARCHAR, cicid::VARCHAR, r::VARCHAR FROM staged_arrivals AS r
    UNION ALL SELECT 'population', statecode, city, NULL, r::VARCHAR
    FROM (SELECT * EXCLUDE (id) FROM population_dimension) AS r
    UNION ALL SELECT 'airportus', iata_code, NULL, NULL, r::VARCHAR FROM airport_dimension AS r
    UNION ALL SELECT 'country', code::VARCHAR, NULL, NULL, country FROM country_dimension
    UNION ALL SELECT 'visa', code::VARCHAR, NULL, NULL, description FROM visa_dimension
    UNION ALL SELECT 'time', start_time::VARCHAR, NULL, NULL, r::VARCHAR FROM fact_days AS r
)
SELECT table_name, key_1, key_2, key_3, count(*) AS row_count, count(DISTINCT content) AS variants
FROM keyed
GROUP BY ALL
HAVING count(*) > 1

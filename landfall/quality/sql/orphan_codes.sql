-- uses: staged_arrivals, population_dimension, airport_dimension, country_dimension, visa_dimension
WITH orphans (fact_column, code) AS (
    SELECT 'i94cit', i94cit::VARCHAR FROM staged_arrivals ANTI JOIN country_dimension ON i94cit = code
    UNION ALL SELECT 'i94res', i94res::VARCHAR FROM staged_arrivals ANTI JOIN country_dimension ON i94res = code
    UNION ALL SELECT 'i94visa', i94visa::VARCHAR FROM staged_arrivals ANTI JOIN visa_dimension ON i94visa = code
    UNION ALL SELECT 'i94port', i94port FROM staged_arrivals ANTI JOIN airport_dimension ON i94port = iata_code
    UNION ALL SELECT 'i94addr', i94addr FROM staged_arrivals ANTI JOIN population_dimension ON i94addr = statecode
)
SELECT fact_column, code, count(*) AS fact_rows FROM orphans WHERE code IS NOT NULL GROUP BY ALL

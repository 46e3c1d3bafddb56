-- uses: dated_arrivals
SELECT 'departure_order' AS rule, count(*) AS tested_rows, count(*) FILTER (depdate < arrdate) AS failed_rows
FROM dated_arrivals WHERE depdate IS NOT NULL AND arrdate IS NOT NULL
UNION ALL SELECT 'age_birth_year', count(*), count(*) FILTER (abs(i94yr::BIGINT - biryear - i94bir) > 1)
FROM dated_arrivals WHERE i94yr IS NOT NULL AND biryear IS NOT NULL AND i94bir IS NOT NULL
UNION ALL SELECT
    'reporting_month', count(*), count(*) FILTER (year(arrival_date) <> i94yr OR month(arrival_date) <> i94mon)
FROM dated_arrivals WHERE arrival_date IS NOT NULL AND i94yr IS NOT NULL AND i94mon IS NOT NULL
UNION ALL SELECT 'match_flag', count(*), count(*) FILTER ((matflag IS NULL) <> (depdate IS NULL))
FROM dated_arrivals

-- uses: cleaned_arrivals
SELECT
    start_time, i94visa, count(*) AS arrivals,
    count(*) FILTER (i94mode = 1) AS air, count(*) FILTER (i94mode = 2) AS sea, count(*) FILTER (i94mode = 3) AS land,
    count(*) FILTER (i94mode IS NULL OR i94mode NOT IN (1, 2, 3)) AS other_mode
FROM cleaned_arrivals
WHERE start_time IS NOT NULL
GROUP BY ALL

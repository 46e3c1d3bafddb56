-- uses: cleaned_arrivals
SELECT
    start_time, i94addr, count(*) AS arrivals, count(depdate) AS departed,
    max(CASE WHEN dtadfile < '20161230' THEN 1 WHEN dtadfile = '20161230' THEN 2 ELSE 3 END) AS last_run
FROM cleaned_arrivals
WHERE start_time IS NOT NULL
GROUP BY ALL

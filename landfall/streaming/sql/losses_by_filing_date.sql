-- uses: judged_arrivals
WITH fates AS (
    SELECT dtadfile, 'dropped' AS fate FROM arrivals WHERE i94addr IS NULL
    UNION ALL SELECT dtadfile, if(len(breaches) > 0, 'rejected', 'valid') FROM judged_arrivals
)
SELECT
    dtadfile, count(*) AS source_rows, count(*) FILTER (fate = 'dropped') AS dropped_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows, count(*) FILTER (fate = 'valid') AS valid_rows,
    valid_rows > 0 AS passed
FROM fates
GROUP BY dtadfile

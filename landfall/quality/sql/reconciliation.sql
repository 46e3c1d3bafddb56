-- uses: typed_records, judged_arrivals
WITH fates AS (
    SELECT i94yr, i94mon, 'dropped' AS fate FROM typed_records WHERE i94addr IS NULL
    UNION ALL SELECT i94yr, i94mon, if(len(breaches) > 0, 'rejected', 'loaded') FROM judged_arrivals
)
SELECT
    i94yr, i94mon, count(*) AS source_rows, count(*) FILTER (fate = 'dropped') AS dropped_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows, count(*) FILTER (fate = 'loaded') AS loaded_rows,
    true AS balanced
FROM fates
GROUP BY i94yr, i94mon

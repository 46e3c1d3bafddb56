-- uses: arrivals_without_nan
WITH months AS (
    SELECT * REPLACE (try_cast(trunc(i94yr) AS INT) AS i94yr, try_cast(trunc(i94mon) AS INT) AS i94mon)
    FROM arrivals_without_nan
),
counts AS (
    SELECT i94yr, i94mon, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (i94yr, i94mon)))
    FROM months
    WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL
    GROUP BY i94yr, i94mon
)
SELECT
    i94yr, i94mon, name AS column_name, total_rows, value / total_rows AS present_share,
    lag(value / total_rows) OVER (PARTITION BY name ORDER BY i94yr, i94mon) AS previous_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (i94yr, i94mon, total_rows)))

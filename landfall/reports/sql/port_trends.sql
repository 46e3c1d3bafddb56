-- uses: port_days
SELECT
    *,
    sum(arrivals) OVER (by_day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) / 7 AS week_average,
    sum(arrivals) OVER by_day::BIGINT AS running_total
FROM port_days
WINDOW by_day AS (PARTITION BY i94port ORDER BY arrdate::BIGINT)

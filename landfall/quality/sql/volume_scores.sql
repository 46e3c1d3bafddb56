-- uses: port_days
WITH days AS (SELECT DISTINCT arrdate FROM port_days),
baselines AS (
    SELECT judged.arrdate, earlier.arrdate AS earlier_day
    FROM days AS judged JOIN days AS earlier ON judged.arrdate::BIGINT - earlier.arrdate IN (7, 14, 21, 28)
    QUALIFY count(*) OVER (PARTITION BY judged.arrdate) = 4
),
expectations AS (
    SELECT i94port, baselines.arrdate, sum(port_days.arrivals) / 4 AS expected
    FROM baselines JOIN port_days ON port_days.arrdate = earlier_day
    GROUP BY ALL
)
SELECT *, (arrivals - expected) / sqrt(expected) AS score, abs(score) > 4 AS unusual
FROM (
    SELECT i94port, arrdate, coalesce(port_days.arrivals, 0) AS arrivals, expected
    FROM expectations LEFT JOIN port_days USING (i94port, arrdate)
)

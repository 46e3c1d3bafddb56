-- uses: port_days
SELECT i94port, window_start, sum(arrivals)::BIGINT AS arrivals
FROM (SELECT *, unnest(generate_series(arrdate::BIGINT - 27, arrdate)) AS window_start FROM port_days)
WHERE (window_start - 3) // 7 * 7 = window_start - 3
GROUP BY ALL

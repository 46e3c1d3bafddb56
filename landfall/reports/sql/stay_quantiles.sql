-- uses: cleaned_arrivals
SELECT
    i94res, count(*) AS stays,
    quantile_disc(days, 0.5) AS p50, quantile_disc(days, 0.9) AS p90, quantile_disc(days, 0.99) AS p99
FROM (SELECT *, depdate::BIGINT - arrdate AS days FROM cleaned_arrivals WHERE depdate >= arrdate)
GROUP BY i94res

-- uses: cleaned_arrivals
SELECT
    i94addr, i94visa, count(*) AS stays, avg(days) AS mean_days, median(days) AS median_days, max(days) AS longest_days
FROM (SELECT *, depdate::BIGINT - arrdate AS days FROM cleaned_arrivals WHERE depdate >= arrdate)
GROUP BY ALL

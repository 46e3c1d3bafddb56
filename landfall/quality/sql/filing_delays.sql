-- uses: dated_arrivals
SELECT
    *,
    CASE WHEN delay_days IS NOT NULL THEN
        sum(filings) OVER (PARTITION BY i94mode ORDER BY delay_days NULLS LAST)
        / sum(filings) FILTER (delay_days IS NOT NULL) OVER (PARTITION BY i94mode)
    END AS cumulative_share
FROM (
    SELECT i94mode, (filed_date - arrival_date)::INT AS delay_days, count(*) AS filings FROM dated_arrivals GROUP BY ALL
)

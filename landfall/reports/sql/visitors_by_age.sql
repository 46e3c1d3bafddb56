-- uses: cleaned_arrivals
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY i94res, i94visa) AS share
FROM (
    SELECT
        i94res, i94visa, CASE WHEN i94bir BETWEEN 0 AND 119 THEN i94bir // 10 * 10 END AS age_from,
        count(*) AS arrivals, count(*) FILTER (gender = 'F') AS female, count(*) FILTER (gender = 'M') AS male,
        count(*) FILTER (gender IS NULL OR gender NOT IN ('F', 'M')) AS other
    FROM cleaned_arrivals
    GROUP BY ALL
)

-- uses: cleaned_arrivals, country_labels
WITH counts AS (
    SELECT i94yr, i94res, count(*) AS arrivals
    FROM cleaned_arrivals
    WHERE i94yr IS NOT NULL AND i94res IS NOT NULL
    GROUP BY ALL
)
SELECT
    i94yr, row_number() OVER (PARTITION BY i94yr ORDER BY arrivals DESC, i94res)::INT AS position, i94res,
    (SELECT label FROM country_labels WHERE code = i94res) AS country,
    arrivals, arrivals / sum(arrivals) OVER (PARTITION BY i94yr) AS share,
    (
        SELECT sum(if(earlier.i94res = counts.i94res, earlier.arrivals, 0))::BIGINT
        FROM counts AS earlier WHERE earlier.i94yr = counts.i94yr::BIGINT - 1
    ) AS previous_arrivals
FROM counts
QUALIFY position <= 20

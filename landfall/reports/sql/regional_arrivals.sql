-- uses: cleaned_arrivals
WITH spellings AS (
    SELECT trim(region, ' ') AS name, count(*) AS uses FROM country_regions WHERE trim(region, ' ') <> '' GROUP BY ALL
),
usual AS (
    SELECT lower(name) AS lowered, first(name ORDER BY uses DESC, name) AS label FROM spellings GROUP BY ALL
),
regions AS (
    SELECT country_code, min(label) AS label
    FROM country_regions JOIN usual ON lowered = lower(trim(region, ' '))
    GROUP BY ALL
),
counts AS (
    SELECT i94yr, i94mon, coalesce(label, 'Unknown') AS region, count(*) AS arrivals
    FROM cleaned_arrivals LEFT JOIN regions ON country_code = i94res
    GROUP BY ALL
),
compared AS (
    SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY i94yr, i94mon) AS share, (
        SELECT sum(if(earlier.region = counts.region, earlier.arrivals, 0))::BIGINT
        FROM counts AS earlier
        WHERE earlier.i94yr = counts.i94yr::BIGINT - 1 AND earlier.i94mon IS NOT DISTINCT FROM counts.i94mon
    ) AS previous_arrivals
    FROM counts
)
SELECT *, arrivals / nullif(previous_arrivals, 0) - 1 AS change FROM compared

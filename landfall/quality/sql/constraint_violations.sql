-- uses: judged_arrivals, judged_airports, judged_populations
WITH numbers AS (
    UNPIVOT (SELECT * FROM arrivals WHERE i94addr IS NOT NULL)
    ON cicid, i94yr, i94mon, i94cit, i94res, arrdate, i94mode, depdate, i94bir, i94visa, "count", biryear, admnum
),
broken AS (
    SELECT 'staging_immigration' AS table_name, unnest(breaches) AS breach FROM judged_arrivals
    UNION ALL SELECT 'airportus', unnest(breaches) FROM judged_airports
    UNION ALL SELECT 'population', unnest(breaches) FROM judged_populations
    UNION ALL SELECT 'staging_immigration', name || ':type' FROM numbers
    WHERE NOT isnan(value)
        AND if(name IN ('cicid', 'admnum'), try_cast(trunc(value) AS BIGINT), try_cast(trunc(value) AS INT)) IS NULL
)
SELECT table_name, split_part(breach, ':', 1) AS column_name, split_part(breach, ':', 2) AS rule, count(*) AS violations
FROM broken
GROUP BY ALL

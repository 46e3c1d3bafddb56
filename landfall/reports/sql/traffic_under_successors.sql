-- uses: cleaned_arrivals, port_labels
WITH RECURSIVE links AS (
    SELECT code, CASE
        WHEN label LIKE 'Collapsed (%)%' THEN split_part(label[12:], ')', 1)
        WHEN label LIKE 'Collapsed into %,%' THEN split_part(label[16:], ',', 1)
    END AS successor
    FROM port_labels
    WHERE successor <> ''
),
walk (port_code, reached, hops) AS (
    SELECT code, code, 0 FROM port_labels
    UNION ALL
    SELECT port_code, successor, hops + 1 FROM walk JOIN links ON code = reached
    WHERE hops < (SELECT count(*) FROM links)
),
resolved AS (
    SELECT
        code AS port_code, reached AS final_code, hops,
        (SELECT count(*) FROM cleaned_arrivals WHERE i94port = code) AS arrivals
    FROM port_labels LEFT JOIN (SELECT * FROM walk ANTI JOIN links ON code = reached) ON port_code = code
)
SELECT *, if(final_code IS NULL, NULL, sum(arrivals) OVER (PARTITION BY final_code))::BIGINT AS final_arrivals
FROM resolved

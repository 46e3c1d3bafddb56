-- uses: cleaned_arrivals
WITH entries AS (SELECT * FROM cleaned_arrivals WHERE admnum > 0 AND arrdate IS NOT NULL),
gaps AS (
    SELECT *, arrdate::BIGINT - lag(arrdate) OVER (PARTITION BY admnum ORDER BY arrdate) AS gap
    FROM (SELECT DISTINCT admnum, arrdate FROM entries)
)
SELECT
    admnum, count(*) AS visits, min(arrdate) AS first_arrdate, max(arrdate) AS last_arrdate,
    max(gap) AS longest_gap_days,
    (SELECT count(DISTINCT i94port) FROM entries WHERE entries.admnum = gaps.admnum) AS ports
FROM gaps
GROUP BY admnum
HAVING count(*) > 1

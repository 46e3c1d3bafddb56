-- uses: cleaned_arrivals
SELECT
    grouping(i94yr, i94addr, i94visa, i94mode)::INT AS rolled_up, i94yr, i94addr, i94visa, i94mode,
    count(*) AS arrivals, count(DISTINCT admnum) FILTER (admnum > 0) AS admissions
FROM cleaned_arrivals
GROUP BY CUBE (i94yr, i94addr, i94visa, i94mode)
HAVING count(*) > 0

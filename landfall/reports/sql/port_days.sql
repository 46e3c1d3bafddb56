-- uses: cleaned_arrivals
SELECT i94port, arrdate, count(*) AS arrivals
FROM cleaned_arrivals
WHERE i94port IS NOT NULL AND arrdate IS NOT NULL
GROUP BY ALL

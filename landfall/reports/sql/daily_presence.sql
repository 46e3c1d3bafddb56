-- uses: cleaned_arrivals
SELECT
    i94addr, day_number, count(*) AS present,
    count(*) FILTER (arrdate = day_number) AS arrived, count(*) FILTER (depdate = day_number) AS departed
FROM cleaned_arrivals
JOIN (SELECT DISTINCT arrdate AS day_number FROM cleaned_arrivals) ON day_number BETWEEN arrdate AND depdate
GROUP BY ALL

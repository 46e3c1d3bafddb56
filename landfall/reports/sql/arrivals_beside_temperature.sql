-- uses: cleaned_arrivals, population_dimension
WITH months AS (
    SELECT i94addr, i94yr, i94mon, count(*) AS arrivals
    FROM cleaned_arrivals
    WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT city, min(statecode) AS state FROM population_dimension GROUP BY city HAVING count(DISTINCT statecode) = 1
),
measured AS (
    SELECT state, dt, average_temperature
    FROM city_temperatures JOIN placed USING (city)
    WHERE country = 'United States' AND isfinite(average_temperature)
)
SELECT months.*, count(dt) AS readings, avg(average_temperature) AS mean_temperature
FROM months LEFT JOIN measured ON state = i94addr AND year(dt) = i94yr AND month(dt) = i94mon
GROUP BY ALL

-- uses: city_locations, distinct_cities
WITH names AS (
    SELECT 'locations' AS dataset, count(*) AS occurrences FROM city_locations WHERE city IS NOT NULL GROUP BY city
    UNION ALL SELECT 'cities', count(*) FROM distinct_cities WHERE city IS NOT NULL GROUP BY city
)
SELECT dataset, occurrences, count(*) AS city_names FROM names GROUP BY ALL

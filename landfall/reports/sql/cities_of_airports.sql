-- uses: airport_dimension, city_locations
WITH points AS (
    SELECT DISTINCT
        iata_code, coordinates,
        try_cast(split_part(coordinates, ',', 2) AS DOUBLE) AS north,
        try_cast(split_part(coordinates, ',', 1) AS DOUBLE) AS east
    FROM airport_dimension
    WHERE regexp_full_match(coordinates, '-?[0-9]+(\.[0-9]+)?, *-?[0-9]+(\.[0-9]+)?')
        AND abs(north) <= 90 AND abs(east) <= 180
),
places AS (
    SELECT
        city,
        try_cast(latitude[:-2] AS DOUBLE) * if(latitude[-1] = 'S', -1, 1) AS north,
        try_cast(longitude[:-2] AS DOUBLE) * if(longitude[-1] = 'W', -1, 1) AS east
    FROM city_locations
    WHERE regexp_full_match(latitude, '[0-9]+(\.[0-9]+)?[NS]') AND regexp_full_match(longitude, '[0-9]+(\.[0-9]+)?[EW]')
        AND city IS NOT NULL AND abs(north) <= 90 AND abs(east) <= 180
)
SELECT iata_code, coordinates, city, distance_km
FROM points LEFT JOIN LATERAL (
    SELECT city, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(places.north - points.north) / 2) ^ 2
        + cos(radians(places.north)) * cos(radians(points.north)) * sin(radians(places.east - points.east) / 2) ^ 2
    ))) AS distance_km
    FROM places
    ORDER BY round(distance_km, 8), city
    LIMIT 1
) ON true

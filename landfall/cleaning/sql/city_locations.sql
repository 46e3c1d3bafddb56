SELECT DISTINCT nullif(city, '') AS city, country, nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude
FROM city_temperatures
WHERE country = 'United States'

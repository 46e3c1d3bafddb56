SELECT
    dt, if(isnan(average_temperature), NULL, average_temperature) AS average_temperature,
    if(isnan(average_temperature_uncertainty), NULL, average_temperature_uncertainty)
        AS average_temperature_uncertainty,
    city, country, nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude
FROM city_temperatures
WHERE country = 'United States' AND city = 'Newark'

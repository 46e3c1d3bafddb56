-- uses: cleaned_arrivals, time_dimension, visa_dimension, country_dimension, airport_dimension
SELECT
    cicid, i94port, start_time, day, week, month, year, weekday,
    (SELECT min(description) FROM visa_dimension WHERE code = i94visa) AS visa,
    (SELECT min(country) FROM country_dimension WHERE code = i94cit) AS citizenship_country,
    (SELECT min(country) FROM country_dimension WHERE code = i94res) AS residence_country,
    (SELECT min(name) FROM airport_dimension WHERE iata_code = i94port) AS airport_name
FROM cleaned_arrivals LEFT JOIN time_dimension USING (start_time)

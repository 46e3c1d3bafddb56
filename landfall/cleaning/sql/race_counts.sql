SELECT DISTINCT
    nullif(city, '') AS city, nullif(state, '') AS state, nullif(state_code, '') AS state_code,
    nullif(race, '') AS race, "count"
FROM city_demographics

SELECT DISTINCT
    nullif(city, '') AS city, nullif(state, '') AS state, if(isnan(median_age), NULL, median_age) AS median_age,
    male_population, female_population, total_population, number_of_veterans, foreign_born,
    if(isnan(average_household_size), NULL, average_household_size) AS average_household_size,
    nullif(state_code, '') AS state_code
FROM city_demographics
WHERE coalesce(male_population, female_population) IS NOT NULL

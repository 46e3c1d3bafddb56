-- uses: distinct_cities
SELECT
    state_code AS statecode, city, state, median_age AS medianage, male_population AS malepopulation,
    female_population AS femalepopulation, total_population AS totalpopulation,
    coalesce(number_of_veterans, 0) AS numberofveterans, coalesce(foreign_born, 0) AS foreignborn,
    coalesce(average_household_size, 0) AS averagehouseholdsize
FROM distinct_cities

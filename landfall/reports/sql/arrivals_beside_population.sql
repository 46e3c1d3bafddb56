-- uses: cleaned_arrivals, population_dimension
SELECT
    i94addr, arrivals, count(statecode) AS cities, sum(totalpopulation)::BIGINT AS city_population,
    sum(foreignborn)::BIGINT AS foreign_born, sum(numberofveterans)::BIGINT AS veterans,
    1000 * arrivals / nullif(city_population, 0) AS arrivals_per_1000
FROM (SELECT i94addr, count(*) AS arrivals FROM cleaned_arrivals GROUP BY i94addr)
LEFT JOIN population_dimension ON statecode = i94addr
GROUP BY i94addr, arrivals

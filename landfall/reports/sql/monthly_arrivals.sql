-- uses: star_join
SELECT residence_country AS country, year, month, visa, count(*) AS arrivals FROM star_join GROUP BY ALL

-- uses: country_dimension
SELECT code, min(country) AS label FROM country_dimension GROUP BY code

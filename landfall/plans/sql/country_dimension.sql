-- uses: cleaned_countries
SELECT row_number() OVER (ORDER BY code, country)::INT - 1 AS id, *
FROM (SELECT try_cast(code AS INT) AS code, label AS country FROM cleaned_countries WHERE accepted)

-- uses: cleaned_visas
SELECT row_number() OVER (ORDER BY code, description)::INT - 1 AS id, *
FROM (SELECT try_cast(code AS INT) AS code, label AS description FROM cleaned_visas WHERE accepted)

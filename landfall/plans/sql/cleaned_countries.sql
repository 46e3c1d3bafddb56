SELECT DISTINCT
    trim(id, ' ') AS code, nullif(trim(country, ' '), '') AS label,
    (regexp_full_match(code, '[0-9]{1,9}') AND length(label) <= 255) IS TRUE AS accepted
FROM country_codes

SELECT DISTINCT
    trim(id, ' ') AS code, nullif(trim(description, ' '), '') AS label,
    (regexp_full_match(code, '[0-9]{1,9}') AND length(label) <= 60) IS TRUE AS accepted
FROM visa_codes

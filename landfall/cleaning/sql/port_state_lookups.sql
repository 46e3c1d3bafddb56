SELECT DISTINCT lookup, trim(id, ' ') AS code, trim(description, ' ') AS label
FROM (SELECT 'port' AS lookup, * FROM port_codes UNION ALL SELECT 'state', * FROM state_codes)
WHERE code <> '' AND label <> ''

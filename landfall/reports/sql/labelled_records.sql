-- uses: typed_records, state_labels, port_labels
WITH coded AS (
    SELECT *, if(i94addr IS NULL OR i94addr IN (SELECT code FROM state_labels), i94addr, '99') AS state_code
    FROM typed_records
)
SELECT
    cicid, i94addr, i94port, state_code,
    (SELECT label FROM state_labels WHERE code = state_code) AS state_label,
    (SELECT label FROM port_labels WHERE code = i94port) AS port_label,
    CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not reported' END AS mode_label
FROM coded

-- uses: port_labels
SELECT code, trim(left(label, length(label) - length(tail) - 1), ' ') AS town, left(ltrim(tail, ' '), 2) AS state
FROM (SELECT *, string_split(label, ',')[-1] AS tail FROM port_labels WHERE contains(label, ','))
WHERE regexp_matches(tail, '^ *[A-Z]{2}( |$)')

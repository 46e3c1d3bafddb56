-- uses: cleaned_arrivals, port_labels, domestic_ports, airport_dimension
SELECT
    code AS i94port, label AS port_label, name AS airport_name, iso_region AS airport_region,
    (SELECT count(*) FROM cleaned_arrivals AS arrival WHERE arrival.i94port = code) AS arrivals
FROM port_labels JOIN airport_dimension ON iata_code = code
WHERE code NOT IN (
    SELECT code FROM domestic_ports JOIN airport_dimension ON iata_code = code AND iso_region = 'US-' || state
)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY name, iso_region) = 1

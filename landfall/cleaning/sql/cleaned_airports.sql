SELECT
    iata_code, nullif(name, '') AS name, type, if(isnan(elevation_ft), NULL, elevation_ft) AS elevation_ft, iso_country,
    nullif(iso_region, '') AS iso_region, nullif(municipality, '') AS municipality,
    nullif(gps_code, '') AS gps_code, nullif(local_code, '') AS local_code, nullif(coordinates, '') AS coordinates
FROM airport_codes
WHERE type IN ('small_airport', 'medium_airport', 'large_airport') AND iso_country = 'US' AND iata_code <> ''

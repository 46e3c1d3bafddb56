-- uses: cleaned_airports
SELECT *, list_distinct([
    if(name IS NULL, 'name:required', NULL),
    if(iso_region IS NULL, 'iso_region:required', NULL),
    if(municipality IS NULL, 'municipality:required', NULL),
    if(coordinates IS NULL, 'coordinates:required', NULL),
    if(length(iata_code) > 6, 'iata_code:length', NULL),
    if(length(name) > 255, 'name:length', NULL),
    if(length(iso_region) > 20, 'iso_region:length', NULL),
    if(length(municipality) > 120, 'municipality:length', NULL),
    if(length(gps_code) > 60, 'gps_code:length', NULL),
    if(length(local_code) > 60, 'local_code:length', NULL),
    if(length(coordinates) > 80, 'coordinates:length', NULL)
]) AS breaches
FROM cleaned_airports

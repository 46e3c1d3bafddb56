-- uses: cleaned_populations
SELECT *, list_distinct([
    if(statecode IS NULL, 'statecode:required', NULL),
    if(city IS NULL, 'city:required', NULL),
    if(state IS NULL, 'state:required', NULL),
    if(medianage IS NULL, 'medianage:required', NULL),
    if(malepopulation IS NULL, 'malepopulation:required', NULL),
    if(femalepopulation IS NULL, 'femalepopulation:required', NULL),
    if(totalpopulation IS NULL, 'totalpopulation:required', NULL),
    if(length(statecode) > 255, 'statecode:length', NULL),
    if(length(city) > 255, 'city:length', NULL),
    if(length(state) > 255, 'state:length', NULL)
]) AS breaches
FROM cleaned_populations

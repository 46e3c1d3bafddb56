-- Cleaned arrivals with the list of staging rules that each breaks.
-- uses: cleaned_arrivals
SELECT *, list_sort(list_distinct([
    if(cicid IS NULL, 'cicid:required', NULL),
    if(i94port IS NULL, 'i94port:required', NULL),
    if(arrdate IS NULL, 'arrdate:required', NULL),
    if(i94visa IS NULL, 'i94visa:required', NULL),
    if(start_time IS NULL, 'start_time:required', NULL),
    if(length(i94port) > 6, 'i94port:length', NULL),
    if(length(i94addr) > 60, 'i94addr:length', NULL),
    if(length(dtadfile) > 20, 'dtadfile:length', NULL),
    if(length(visapost) > 60, 'visapost:length', NULL),
    if(length(entdepa) > 8, 'entdepa:length', NULL),
    if(length(entdepd) > 8, 'entdepd:length', NULL),
    if(length(matflag) > 8, 'matflag:length', NULL),
    if(length(dtaddto) > 8, 'dtaddto:length', NULL),
    if(length(gender) > 1, 'gender:length', NULL),
    if(length(airline) > 8, 'airline:length', NULL),
    if(length(fltno) > 8, 'fltno:length', NULL),
    if(length(visatype) > 4, 'visatype:length', NULL)
])) AS breaches
FROM cleaned_arrivals

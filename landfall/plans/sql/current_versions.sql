-- uses: cleaned_arrivals
SELECT i94yr, i94mon, cicid, dtadfile, depdate, i94addr
FROM cleaned_arrivals
WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL AND cicid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY i94yr, i94mon, cicid ORDER BY dtadfile DESC NULLS LAST, depdate DESC NULLS LAST, i94addr DESC
) = 1

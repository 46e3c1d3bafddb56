-- uses: judged_populations
SELECT
    row_number() OVER (
        ORDER BY statecode, city, state, medianage, malepopulation, femalepopulation, totalpopulation,
            numberofveterans, foreignborn, averagehouseholdsize
    )::INT - 1 AS id,
    * EXCLUDE (breaches)
FROM judged_populations
WHERE len(breaches) = 0

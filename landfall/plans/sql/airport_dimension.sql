-- uses: judged_airports
SELECT * EXCLUDE (breaches) FROM judged_airports WHERE len(breaches) = 0

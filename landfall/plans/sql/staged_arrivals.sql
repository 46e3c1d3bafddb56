-- uses: judged_arrivals
SELECT * EXCLUDE (breaches) FROM judged_arrivals WHERE len(breaches) = 0

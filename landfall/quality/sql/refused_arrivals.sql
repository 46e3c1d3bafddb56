-- uses: judged_arrivals
SELECT * EXCLUDE (breaches), array_to_string(breaches, ',') AS reasons FROM judged_arrivals WHERE len(breaches) > 0

-- uses: cleaned_arrivals
SELECT * FROM cleaned_arrivals ORDER BY i94yr, i94mon, cicid, COLUMNS(*) LIMIT 5

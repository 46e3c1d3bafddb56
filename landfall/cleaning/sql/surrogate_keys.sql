-- uses: cleaned_arrivals
SELECT row_number() OVER (ORDER BY i94yr, i94mon, cicid) AS id, i94yr, i94mon, cicid FROM cleaned_arrivals

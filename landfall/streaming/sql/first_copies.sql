-- uses: cleaned_arrivals
SELECT DISTINCT * FROM cleaned_arrivals

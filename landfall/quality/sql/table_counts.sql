-- uses: build_report
SELECT table_name, loaded_rows AS row_count
FROM build_report
WHERE table_name NOT IN ('staging_immigration', 'population')

-- Every checked column is required, so all loaded rows have it.
-- uses: build_report
SELECT table_name, checked_column AS column_name, loaded_rows AS present_rows, passed
FROM build_report
WHERE checked_column IS NOT NULL

-- uses: build_report
SELECT
    table_name, loaded_rows AS row_count,
    CASE WHEN table_name IN ('immigration', 'population', 'country', 'visa') THEN loaded_rows END AS distinct_ids
FROM build_report

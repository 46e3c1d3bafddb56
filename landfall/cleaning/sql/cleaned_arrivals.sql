-- uses: typed_records
SELECT * FROM typed_records WHERE i94addr IS NOT NULL

-- uses: label_entries
WITH issues AS (
    SELECT format_name, code, issued_on, first(label ORDER BY doc_id DESC, label) AS label
    FROM label_entries JOIN label_docs USING (doc_id)
    GROUP BY ALL
),
changes AS (
    SELECT * FROM issues
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY format_name, code ORDER BY issued_on)
)
SELECT
    format_name, code, issued_on AS valid_from,
    lead(issued_on) OVER (PARTITION BY format_name, code ORDER BY issued_on) AS valid_to, label
FROM changes

-- uses: label_entries
SELECT format_name, code, replace(entry.label, ';', ',') AS label, doc_id
FROM label_entries AS entry JOIN label_docs USING (doc_id)
QUALIFY row_number() OVER (PARTITION BY format_name, code ORDER BY issued_on DESC, doc_id DESC, entry.label) = 1

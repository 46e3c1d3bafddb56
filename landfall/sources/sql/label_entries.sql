-- Documents are cut into tokens and lines; a line is in a list from a `value` line up to the next semicolon.
WITH tokenised AS (
    SELECT doc_id, regexp_extract_all(
        replace(text, chr(13) || chr(10), chr(10)), '(?s)''[^''\n]*''?|/\*.*?(?:\*/|$)|[^''/;\n]+|.'
    ) AS tokens
    FROM label_docs
),
tokens AS (
    SELECT
        *,
        count(*) FILTER (token = chr(10)) OVER so_far AS line_number,
        count(*) FILTER (token = ';') OVER so_far AS statement,
        count(*) FILTER (token = ';') OVER (PARTITION BY doc_id) AS semicolons
    FROM (SELECT doc_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenised)
    WHERE NOT starts_with(token, '/*')
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
),
lines AS (
    SELECT doc_id, statement, line_number, ltrim(string_agg(token, '' ORDER BY place), chr(10)) AS line
    FROM tokens
    WHERE statement < semicolons
    GROUP BY ALL
),
listed AS (
    SELECT
        doc_id,
        first_value(nullif(regexp_extract(line, '(?i)^[ \t]*value[ \t]+(\$?\w+)[ \t]*$', 1), '') IGNORE NULLS)
            OVER (PARTITION BY doc_id, statement ORDER BY line_number) AS format_name,
        regexp_extract(
            line, '^[ \t]*(?:([0-9]+)|''((?:[^'']|'''')*)'')[ \t]*(=)[ \t]*''((?:[^'']|'''')*)''[ \t]*$',
            ['digits', 'code', 'sign', 'label']
        ) AS entry
    FROM lines
)
SELECT
    doc_id, format_name, trim(replace(concat(entry.digits, entry.code), '''''', ''''), ' ') AS code,
    trim(replace(entry.label, '''''', ''''), ' ') AS label
FROM listed
WHERE format_name IS NOT NULL AND entry.sign = '='

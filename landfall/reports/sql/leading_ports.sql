-- uses: cleaned_arrivals, port_labels
SELECT
    i94res, row_number() OVER busiest_first::INT AS position, i94port, label AS port_label, count(*) AS arrivals,
    sum(count(*)) OVER busiest_first / sum(count(*)) OVER (PARTITION BY i94res) AS cumulative_share
FROM cleaned_arrivals LEFT JOIN port_labels ON code = i94port
WHERE i94res IS NOT NULL AND i94port IS NOT NULL
GROUP BY i94res, i94port, label
WINDOW busiest_first AS (PARTITION BY i94res ORDER BY count(*) DESC, i94port)
QUALIFY position <= 5

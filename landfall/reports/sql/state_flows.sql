-- uses: cleaned_arrivals, domestic_ports, state_labels
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY entry_state) AS share
FROM (
    SELECT port.state AS entry_state, coalesce(listed.code, '99') AS destination_state, count(*) AS arrivals
    FROM cleaned_arrivals
    LEFT JOIN domestic_ports AS port ON port.code = i94port
    LEFT JOIN state_labels AS listed ON listed.code = i94addr
    GROUP BY ALL
)

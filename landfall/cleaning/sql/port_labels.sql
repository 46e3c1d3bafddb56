-- uses: port_state_lookups
SELECT code, min(label) AS label FROM port_state_lookups WHERE lookup = 'port' GROUP BY code

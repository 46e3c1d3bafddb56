-- uses: current_versions
SELECT i94addr, count(*) AS records, count(*) - count(depdate) AS open_stays FROM current_versions GROUP BY i94addr

-- uses: arrivals_without_nan
SELECT *, count(*) AS copies FROM arrivals_without_nan GROUP BY ALL

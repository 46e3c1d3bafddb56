-- uses: cleaned_arrivals, airport_dimension
WITH carriers AS (SELECT i94port, airline, count(*) AS flown FROM cleaned_arrivals WHERE i94mode = 1 GROUP BY ALL)
SELECT
    iata_code, name, coalesce(sum(flown), 0)::BIGINT AS arrivals, count(airline) AS airlines,
    first(airline ORDER BY flown DESC, airline) FILTER (airline IS NOT NULL) AS top_airline,
    max(flown) FILTER (airline IS NOT NULL) / sum(flown) AS top_share
FROM (SELECT iata_code, min(name) AS name FROM airport_dimension GROUP BY iata_code)
LEFT JOIN carriers ON i94port = iata_code
GROUP BY iata_code, name

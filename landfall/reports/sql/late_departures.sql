-- uses: dated_arrivals
SELECT
    i94yr, visatype, count(departure_date) AS departed, count(*) - departed AS no_departure,
    count(*) FILTER (departure_date > admitted_until) AS late_departures,
    count(*) FILTER (departure_date > admitted_until) / nullif(departed, 0) AS late_rate,
    avg(departure_date - admitted_until) FILTER (departure_date > admitted_until) AS mean_days_late
FROM dated_arrivals
WHERE admitted_until IS NOT NULL
GROUP BY i94yr, visatype

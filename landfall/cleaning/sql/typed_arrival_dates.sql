-- uses: dated_arrivals
SELECT
    cicid, start_time::VARCHAR AS start_time_text, arrival_date::TIMESTAMP AS arrival_time,
    arrival_date, departure_date, filed_date, admitted_until
FROM dated_arrivals

-- uses: dated_arrivals
SELECT DISTINCT
    start_time, day(arrival_date)::INT AS day, week(arrival_date)::INT AS week, month(arrival_date)::INT AS month,
    year(arrival_date)::INT AS year, isodow(arrival_date)::INT AS weekday
FROM dated_arrivals
WHERE arrival_date IS NOT NULL

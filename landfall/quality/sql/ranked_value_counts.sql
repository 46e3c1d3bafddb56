SELECT
    name AS column_name, value, count(*) AS row_count,
    row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) AS position
FROM (UNPIVOT arrivals ON i94port, i94addr, visapost, gender, airline, fltno, visatype)
GROUP BY name, value

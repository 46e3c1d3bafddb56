-- uses: dated_arrivals, label_periods
SELECT i94port, valid_from, label, count(*) AS arrivals
FROM dated_arrivals LEFT JOIN (SELECT * FROM label_periods WHERE format_name = '$i94prtl')
    ON code = i94port AND arrival_date >= valid_from AND arrival_date < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL

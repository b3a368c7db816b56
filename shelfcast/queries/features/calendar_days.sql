SELECT * REPLACE (substr(d, 3)::INT AS d, date::DATE AS date)
FROM retail_calendar

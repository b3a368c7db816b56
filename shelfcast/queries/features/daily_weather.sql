SELECT DISTINCT state_id, substr(d, 3)::INT AS d, awnd, prcp, tavg
FROM state_weather

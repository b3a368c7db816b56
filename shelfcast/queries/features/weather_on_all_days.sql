SELECT store_id, item_id, d, state_id, w.d IS NOT NULL AS has_weather, awnd, prcp, tavg
FROM released_grid
LEFT JOIN daily_weather AS w USING (state_id, d)

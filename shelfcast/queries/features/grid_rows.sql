SELECT store_id, item_id, d, sales
FROM drop_warmup_rows
JOIN weather_on_all_days USING (store_id, item_id, d)
WHERE has_weather

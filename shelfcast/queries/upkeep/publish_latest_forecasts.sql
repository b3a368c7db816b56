SELECT DISTINCT ON (store_id, item_id, d) store_id, item_id, d, run_id, step, forecast
FROM past_forecasts
WHERE forecast IS NOT NULL
ORDER BY step, run_id DESC

SELECT DISTINCT run_id, d - step AS origin
FROM past_forecasts

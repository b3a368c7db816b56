SELECT store_id, item_id, d, d - 1941 AS step, rolling_mean_60 AS forecast
FROM rolling_sales_stats
WHERE d > 1941

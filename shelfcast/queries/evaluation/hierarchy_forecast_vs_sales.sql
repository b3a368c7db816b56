SELECT run_id, place_level, product_level, place, product, d,
       coalesce(sum(sales), 0)::BIGINT AS sales, coalesce(sum(forecast), 0) AS forecast,
       count(*) - count(forecast) AS n_missing
FROM unpivot_sales
JOIN forecast_runs ON d BETWEEN origin + 1 AND origin + 28
JOIN series_nodes USING (store_id, item_id)
LEFT JOIN (SELECT DISTINCT * FROM past_forecasts) USING (run_id, store_id, item_id, d)
GROUP BY ALL

SELECT DISTINCT request_id, store_id, item_id,
       CASE
           WHEN stores.store_id IS NULL THEN 'store_not_found'
           WHEN series.item_id IS NULL THEN 'item_not_found'
           ELSE 'ok'
       END AS status
FROM forecast_requests
LEFT JOIN (SELECT DISTINCT store_id FROM sales_wide) AS stores USING (store_id)
LEFT JOIN (SELECT DISTINCT store_id, item_id FROM grid_rows WHERE d > 1941) AS series
    USING (store_id, item_id)

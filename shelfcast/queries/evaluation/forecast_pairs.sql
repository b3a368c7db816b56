SELECT DISTINCT run_id, d - step AS origin, store_id, item_id, dept_id, d, step,
       sales AS y, forecast AS m,
       if(m > 0, 2 * (10 * y * pow(m, -0.1) + pow(m, 0.9) / 0.9 - pow(y, 0.9) / 0.09), NULL)
           AS unit_deviance
FROM past_forecasts
JOIN unpivot_sales USING (store_id, item_id, d)
WHERE sales IS NOT NULL AND forecast IS NOT NULL

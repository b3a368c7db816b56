WITH errors AS (
    SELECT run_id, place_level, product_level, place, product, avg((forecast - sales) ** 2) AS mse
    FROM hierarchy_forecast_vs_sales
    GROUP BY ALL
)
SELECT run_id, place_level, product_level, place, product, mse, scale,
       sqrt(mse / nullif(scale, 0)) AS scaled_error, weight
FROM errors
JOIN forecast_runs USING (run_id)
JOIN node_yardsticks USING (origin, place_level, product_level, place, product)

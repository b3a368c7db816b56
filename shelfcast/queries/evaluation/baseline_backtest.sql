WITH forecasts AS (
    SELECT store_id, 709 + (d - 710) // 28 * 28 AS origin, sales AS y,
           unnest([7, 14, 30, 60]) AS window_days,
           unnest([rolling_mean_7, rolling_mean_14, rolling_mean_30, rolling_mean_60]) + 0.01 AS m
    FROM drop_warmup_rows
    JOIN rolling_sales_stats USING (store_id, item_id, d)
    WHERE d BETWEEN 710 AND 1941
),
scores AS (
    SELECT store_id, origin, window_days, count(*) AS n_rows, sqrt(avg((y - m) ** 2)) AS rmse,
           avg(2 * (10 * y * pow(m, -0.1) + pow(m, 0.9) / 0.9 - pow(y, 0.9) / 0.09))
               AS deviance
    FROM forecasts
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking = 1 AS is_best
FROM scores
WINDOW ranking AS (PARTITION BY store_id, origin ORDER BY round(deviance, 9), window_days)

WITH origins AS (
    SELECT origin FROM forecast_runs UNION SELECT 1941
),
changes AS (
    SELECT place_level, product_level, place, product, d,
           sales - lag(sales) OVER node AS change,
           min(d) FILTER (sales <> 0) OVER node AS first_sale_d
    FROM hierarchy_sales
    WINDOW node AS (PARTITION BY place_level, product_level, place, product ORDER BY d)
),
scales AS (
    SELECT origin, place_level, product_level, place, product, min(first_sale_d) AS first_sale_d,
           avg(change ** 2) FILTER (d > first_sale_d) AS scale
    FROM changes
    JOIN origins ON d <= origin
    GROUP BY ALL
),
revenues AS (
    SELECT origin, place_level, product_level, place, product,
           coalesce(sum(sales * sell_price), 0) AS revenue
    FROM unpivot_sales
    JOIN origins ON d BETWEEN origin - 27 AND origin
    JOIN calendar_days USING (d)
    JOIN series_nodes USING (store_id, item_id)
    LEFT JOIN distinct_prices USING (store_id, item_id, wm_yr_wk)
    GROUP BY ALL
)
SELECT origin, place_level, product_level, place, product, revenue,
       coalesce(revenue / nullif(sum(revenue) OVER whole_level, 0), 0) AS weight,
       first_sale_d, scale
FROM revenues
JOIN scales USING (origin, place_level, product_level, place, product)
WINDOW whole_level AS (PARTITION BY origin, place_level, product_level)

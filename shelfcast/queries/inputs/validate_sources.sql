WITH cells AS (
    SELECT sales, wm_yr_wk, release_week, sell_price
    FROM unpivot_sales
    JOIN calendar_days USING (d)
    LEFT JOIN release_weeks USING (store_id, item_id)
    LEFT JOIN distinct_prices USING (store_id, item_id, wm_yr_wk)
),
state_days AS (
    SELECT state_id, unnest((SELECT list(d) FROM calendar_days)) AS d
    FROM (SELECT DISTINCT state_id FROM sales_wide)
)
SELECT 'price_repeats' AS check_name, count(*) - (SELECT count(*) FROM distinct_prices) AS n_found
FROM weekly_prices
UNION ALL
SELECT 'weather_repeats', count(*) - (SELECT count(*) FROM daily_weather) FROM state_weather
UNION ALL
SELECT 'price_null', count(*) FROM distinct_prices WHERE sell_price IS NULL
UNION ALL
SELECT 'price_not_positive', count(*) FROM distinct_prices WHERE sell_price <= 0
UNION ALL
SELECT 'price_week_unknown', count(*) FROM distinct_prices ANTI JOIN calendar_days USING (wm_yr_wk)
UNION ALL
SELECT 'series_only_priced', count(*)
FROM release_weeks ANTI JOIN sales_wide USING (store_id, item_id)
UNION ALL
SELECT 'series_never_priced', count(*)
FROM sales_wide ANTI JOIN release_weeks USING (store_id, item_id)
UNION ALL
SELECT 'sales_null', count(*) FROM cells WHERE sales IS NULL
UNION ALL
SELECT 'sales_before_release', count(*) FROM cells WHERE sales > 0 AND wm_yr_wk < release_week
UNION ALL
SELECT 'sales_without_price', count(*) FROM cells WHERE sales > 0 AND sell_price IS NULL
UNION ALL
SELECT 'weather_day_missing', count(*) FROM state_days ANTI JOIN daily_weather USING (state_id, d)
UNION ALL
SELECT 'weather_measure_null', count(*) FROM daily_weather WHERE awnd + prcp + tavg IS NULL

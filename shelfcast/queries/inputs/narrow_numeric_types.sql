WITH cells AS (
    SELECT 'sales_wide' AS source, 'd_' || d AS column_name, true AS is_whole, sales::DOUBLE AS cell
    FROM unpivot_sales
    UNION ALL
    SELECT 'retail_calendar', name, true, cell
    FROM retail_calendar UNPIVOT INCLUDE NULLS (
        cell FOR name IN (wm_yr_wk, wday, month, year, snap_ca, snap_tx, snap_wi)
    )
    UNION ALL
    SELECT 'weekly_prices', 'wm_yr_wk', true, wm_yr_wk FROM weekly_prices
    UNION ALL
    SELECT 'weekly_prices', 'sell_price', false, sell_price FROM weekly_prices
    UNION ALL
    SELECT 'state_weather', name, false, cell
    FROM state_weather UNPIVOT INCLUDE NULLS (cell FOR name IN (awnd, prcp, tavg))
)
SELECT source, column_name, min(cell) AS min_value, max(cell) AS max_value,
       CASE
           WHEN is_whole AND (min(cell) < -32768 OR max(cell) > 32767) THEN 'int'
           WHEN is_whole THEN 'smallint'
           WHEN max(abs(cell)) > 3.4e38 THEN 'double'
           ELSE 'float'
       END AS narrow_type
FROM cells
GROUP BY source, column_name, is_whole

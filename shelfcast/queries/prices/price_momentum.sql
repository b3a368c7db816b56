SELECT store_id, item_id, wm_yr_wk, month, year, sell_price,
       sell_price / nullif(lag(sell_price) OVER by_week, 0) AS price_momentum,
       sell_price / nullif(avg(sell_price) OVER same_month, 0) AS price_momentum_m,
       sell_price / nullif(avg(sell_price) OVER same_year, 0) AS price_momentum_y
FROM distinct_prices
JOIN week_periods USING (wm_yr_wk)
WINDOW by_week AS (PARTITION BY store_id, item_id ORDER BY wm_yr_wk),
       same_month AS (PARTITION BY store_id, item_id, month),
       same_year AS (PARTITION BY store_id, item_id, year)

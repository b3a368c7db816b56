WITH all_weeks AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price,
           max(sell_price) OVER series AS price_max,
           min(sell_price) OVER series AS price_min,
           stddev_samp(sell_price) OVER series AS price_std,
           avg(sell_price) OVER series AS price_mean,
           sell_price / nullif(max(sell_price) OVER series, 0) AS price_norm,
           (count(DISTINCT sell_price) OVER series)::INT AS price_nunique,
           if(sell_price IS NULL, NULL, count(DISTINCT item_id) OVER price)::INT AS item_nunique
    FROM upsert_weekly_prices
    WINDOW series AS (PARTITION BY store_id, item_id), price AS (PARTITION BY store_id, sell_price)
)
SELECT all_weeks.*,
       sell_price / nullif(lag(sell_price) OVER by_week, 0) AS price_momentum,
       sell_price / nullif(avg(sell_price) OVER same_month, 0) AS price_momentum_m,
       sell_price / nullif(avg(sell_price) OVER same_year, 0) AS price_momentum_y
FROM all_weeks
JOIN week_periods USING (wm_yr_wk)
WINDOW by_week AS (PARTITION BY store_id, item_id ORDER BY wm_yr_wk),
       same_month AS (PARTITION BY store_id, item_id, month),
       same_year AS (PARTITION BY store_id, item_id, year)

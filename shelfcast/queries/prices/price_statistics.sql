WITH series AS (
    SELECT store_id, item_id,
           max(sell_price) AS price_max, min(sell_price) AS price_min,
           stddev_samp(sell_price) AS price_std, avg(sell_price) AS price_mean,
           count(DISTINCT sell_price)::INT AS price_nunique
    FROM distinct_prices
    GROUP BY ALL
)
SELECT store_id, item_id, wm_yr_wk, sell_price, price_max, price_min, price_std, price_mean,
       sell_price / nullif(price_max, 0) AS price_norm, price_nunique
FROM distinct_prices
JOIN series USING (store_id, item_id)

WITH weekly AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price, price_max, price_min, price_std, price_mean,
           price_norm, price_nunique, item_nunique
    FROM price_statistics
    LEFT JOIN price_point_items USING (store_id, sell_price)
)
SELECT store_id, item_id, d, weekly.* EXCLUDE (store_id, item_id, wm_yr_wk),
       m.price_momentum, price_momentum_m, price_momentum_y
FROM released_grid
LEFT JOIN weekly USING (store_id, item_id, wm_yr_wk)
LEFT JOIN price_momentum AS m USING (store_id, item_id, wm_yr_wk)

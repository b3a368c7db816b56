SELECT store_id, item_id, count(*)::INT AS n_weeks, min(wm_yr_wk) AS release_week,
       min(sell_price) AS price_min, max(sell_price) AS price_max, avg(sell_price) AS price_mean,
       stddev_samp(sell_price) AS price_std, count(DISTINCT sell_price)::INT AS price_nunique
FROM upsert_weekly_prices
GROUP BY ALL

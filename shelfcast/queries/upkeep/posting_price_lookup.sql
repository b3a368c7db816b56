SELECT DISTINCT posting_id, store_id, item_id, d, units, wm_yr_wk, sell_price,
       units * sell_price AS revenue
FROM till_postings
LEFT JOIN calendar_days USING (d)
LEFT JOIN distinct_prices USING (store_id, item_id, wm_yr_wk)

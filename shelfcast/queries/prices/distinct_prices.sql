SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price
FROM weekly_prices

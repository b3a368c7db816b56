SELECT place_level, product_level, place, product, d, sum(units)::BIGINT AS sales,
       coalesce(sum(units * round(sell_price * 100)::BIGINT), 0)::BIGINT AS revenue_cents,
       count(*) - count(sell_price) AS n_unpriced
FROM counted_postings
JOIN calendar_days USING (d)
JOIN series_nodes USING (store_id, item_id)
LEFT JOIN distinct_prices USING (store_id, item_id, wm_yr_wk)
GROUP BY ALL

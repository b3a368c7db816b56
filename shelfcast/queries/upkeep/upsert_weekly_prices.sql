WITH deciding AS (
    SELECT *
    FROM price_changes
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT store_id, item_id, wm_yr_wk, sell_price, change_id
FROM deciding
WHERE NOT removed
UNION ALL
SELECT store_id, item_id, wm_yr_wk, sell_price, NULL
FROM distinct_prices
ANTI JOIN deciding USING (store_id, item_id, wm_yr_wk)

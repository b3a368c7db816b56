SELECT store_id, sell_price, count(DISTINCT item_id)::INT AS item_nunique
FROM weekly_prices
WHERE sell_price IS NOT NULL
GROUP BY ALL

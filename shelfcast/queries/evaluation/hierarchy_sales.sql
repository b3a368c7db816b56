SELECT place_level, product_level, place, product, d,
       coalesce(sum(sales), 0)::BIGINT AS sales, count(sales) AS n_reported
FROM unpivot_sales
JOIN series_nodes USING (store_id, item_id)
GROUP BY ALL

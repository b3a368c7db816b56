SELECT store_id, item_id, d, sales
FROM released_grid
WINDOW looked_at AS (
    PARTITION BY store_id, item_id ORDER BY d ROWS BETWEEN 87 PRECEDING AND 28 PRECEDING
)
QUALIFY d > 1941 OR (sales IS NOT NULL AND count(sales) OVER looked_at = 60)

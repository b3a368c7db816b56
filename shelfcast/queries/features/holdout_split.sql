SELECT store_id, item_id, d, sales,
       if(d <= 1550, 'train', 'valid') AS fold,
       bool_and(d > 1550) OVER (PARTITION BY store_id, item_id) AS is_new
FROM grid_rows
WHERE d BETWEEN 710 AND 1579

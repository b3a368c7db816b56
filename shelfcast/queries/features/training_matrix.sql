SELECT store_id, item_id, sales, d >= 1914 AS is_valid,
       * EXCLUDE (id, item_id, dept_id, cat_id, store_id, state_id, sales)
FROM build_feature_grid
WHERE d BETWEEN 710 AND 1941

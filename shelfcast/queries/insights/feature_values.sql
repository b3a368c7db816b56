SELECT store_id, cat_id, period, sales, feature, value
FROM (
    SELECT store_id, cat_id, if(d <= 1941, 'train', 'horizon') AS period, sales,
           COLUMNS(* EXCLUDE (id, item_id, dept_id, cat_id, store_id, state_id, sales))::DOUBLE
    FROM build_feature_grid
    WHERE d >= 710
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (store_id, cat_id, period, sales))))

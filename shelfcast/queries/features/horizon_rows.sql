SELECT id, item_id, dept_id, cat_id, store_id, state_id,
       (1941 + step)::INT AS d, 'd_' || (1941 + step) AS day_label, step::INT AS step
FROM (
    SELECT id, item_id, dept_id, cat_id, store_id, state_id, unnest(range(1, 29)) AS step
    FROM sales_wide
)

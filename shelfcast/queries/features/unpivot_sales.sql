SELECT id, item_id, dept_id, cat_id, store_id, state_id, substr(day_label, 3)::INT AS d, sales
FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR day_label IN (COLUMNS('^d_[0-9]+$')))

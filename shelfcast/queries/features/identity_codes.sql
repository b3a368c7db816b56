SELECT DISTINCT column_name, label,
       (dense_rank() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code
FROM (SELECT DISTINCT item_id, dept_id, cat_id FROM released_grid)
     UNPIVOT (label FOR column_name IN (item_id, dept_id, cat_id))

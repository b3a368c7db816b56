SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, sales, wm_yr_wk,
       release_week - min(release_week) OVER () AS release
FROM (FROM unpivot_sales UNION ALL BY NAME FROM horizon_rows)
JOIN calendar_days USING (d)
JOIN release_weeks USING (store_id, item_id)
WHERE wm_yr_wk >= release_week

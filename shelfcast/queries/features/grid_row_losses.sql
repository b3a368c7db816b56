WITH fates AS (
    SELECT store_id,
           CASE
               WHEN release_week IS NULL THEN 'never_priced'
               WHEN wm_yr_wk < release_week THEN 'before_release'
               WHEN d <= 1941 AND d < first_d + 87 THEN 'warmup'
               WHEN kept.d IS NULL THEN 'null_sales'
               WHEN w.d IS NULL THEN 'no_weather'
               ELSE 'kept'
           END AS fate
    FROM (FROM unpivot_sales UNION ALL BY NAME FROM horizon_rows)
    JOIN calendar_days USING (d)
    LEFT JOIN release_weeks USING (store_id, item_id)
    LEFT JOIN drop_warmup_rows AS kept USING (store_id, item_id, d)
    LEFT JOIN daily_weather AS w USING (state_id, d)
)
SELECT store_id,
       count(*) AS n_all,
       count(*) FILTER (fate = 'never_priced') AS n_never_priced,
       count(*) FILTER (fate = 'before_release') AS n_before_release,
       count(*) FILTER (fate = 'warmup') AS n_warmup,
       count(*) FILTER (fate = 'null_sales') AS n_null_sales,
       count(*) FILTER (fate = 'no_weather') AS n_no_weather,
       count(*) FILTER (fate = 'kept') AS n_kept
FROM fates
GROUP BY store_id

SELECT store_id, item_id, release_week,
       (SELECT min(d) FROM calendar_days WHERE wm_yr_wk >= release_week) AS first_d
FROM (SELECT store_id, item_id, min(wm_yr_wk) AS release_week FROM weekly_prices GROUP BY ALL)

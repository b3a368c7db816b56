SELECT wm_yr_wk, arg_min(month, d) AS month, arg_min(year, d) AS year
FROM calendar_days
GROUP BY wm_yr_wk

WITH scoped AS (
    SELECT run_id, 'store' AS scope, store_id, y, m, unit_deviance FROM forecast_pairs
    UNION ALL
    SELECT run_id, 'all', 'all', y, m, unit_deviance FROM forecast_pairs
)
SELECT run_id, scope, store_id, count(*) AS n_pairs, count(unit_deviance) AS n_positive,
       sqrt(avg((y - m) ** 2)) AS rmse,
       if(min(y) = max(y), NULL, 1 - avg((y - m) ** 2) / var_pop(y)) AS r2,
       avg(unit_deviance) AS deviance
FROM scoped
GROUP BY ALL

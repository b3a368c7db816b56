WITH shared AS (
    SELECT *
    FROM forecast_pairs
    JOIN (SELECT origin, count(*) AS n_runs FROM forecast_runs GROUP BY origin) USING (origin)
    WHERE m > 0
    QUALIFY count(*) OVER (PARTITION BY origin, store_id, item_id, d) = n_runs
)
SELECT origin, store_id, n_runs, count(*) AS n_pairs, run_id, avg(unit_deviance) AS deviance
FROM shared
GROUP BY origin, store_id, n_runs, run_id
QUALIFY row_number() OVER (PARTITION BY origin, store_id ORDER BY round(deviance, 9), run_id) = 1

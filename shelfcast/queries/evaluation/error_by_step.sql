SELECT run_id, dept_id, step, count(*) AS n_pairs, sum(y)::BIGINT AS sales, sum(m) AS forecast,
       sqrt(avg((y - m) ** 2)) AS rmse, avg(m - y) AS bias
FROM forecast_pairs
GROUP BY ALL

WITH event_days AS (
    SELECT d, event_name_1 AS event_name FROM calendar_days WHERE event_name_1 IS NOT NULL
    UNION
    SELECT d, event_name_2 FROM calendar_days WHERE event_name_2 IS NOT NULL
),
ordinary AS (
    SELECT state_id, dept_id, avg(sales) AS ordinary_mean
    FROM observed_sales
    ANTI JOIN event_days USING (d)
    GROUP BY ALL
)
SELECT state_id, dept_id, event_name, count(*) AS n_rows, avg(sales) AS event_mean, ordinary_mean,
       avg(sales) / nullif(ordinary_mean, 0) AS lift
FROM observed_sales
JOIN event_days USING (d)
LEFT JOIN ordinary USING (state_id, dept_id)
GROUP BY state_id, dept_id, event_name, ordinary_mean

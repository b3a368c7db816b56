WITH flagged AS (
    SELECT store_id, dept_id, sales,
           CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi END
               IS NOT DISTINCT FROM 1 AS is_benefit_day
    FROM observed_sales
    JOIN calendar_days USING (d)
)
SELECT store_id, dept_id,
       count(*) FILTER (is_benefit_day) AS n_benefit,
       count(*) FILTER (NOT is_benefit_day) AS n_other,
       avg(sales) FILTER (is_benefit_day) AS benefit_mean,
       avg(sales) FILTER (NOT is_benefit_day) AS other_mean,
       benefit_mean / nullif(other_mean, 0) AS lift
FROM flagged
GROUP BY store_id, dept_id

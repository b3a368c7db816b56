SELECT run_id, place_level, product_level, count(*) AS n_nodes,
       count(*) - count(scaled_error) AS n_skipped,
       sum(weight * coalesce(scaled_error, 0)) AS level_error,
       avg(level_error) OVER (PARTITION BY run_id) AS run_error
FROM scaled_error_by_node
GROUP BY run_id, place_level, product_level

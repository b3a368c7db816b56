SELECT cat_id, feature, count(value) AS n_pairs,
       CASE
           WHEN stddev_samp(value) >= 1e-9 AND stddev_samp(sales) FILTER (value IS NOT NULL) >= 1e-9
           THEN corr(value, sales)
       END AS correlation
FROM feature_values
WHERE period = 'train'
GROUP BY ALL

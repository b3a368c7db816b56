SELECT store_id, period, feature, count(*) AS n_rows, count(*) - count(value) AS n_null,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       if(stddev_samp(value) < 1e-9, 0, stddev_samp(value)) AS std_value
FROM feature_values
GROUP BY ALL

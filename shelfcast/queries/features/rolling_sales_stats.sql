SELECT store_id, item_id, d,
       if(count(sales) OVER w7 = 7, avg(sales) OVER w7, NULL) AS rolling_mean_7,
       if(count(sales) OVER w7 = 7, stddev_samp(sales) OVER w7, NULL) AS rolling_std_7,
       if(count(sales) OVER w14 = 14, avg(sales) OVER w14, NULL) AS rolling_mean_14,
       if(count(sales) OVER w14 = 14, stddev_samp(sales) OVER w14, NULL) AS rolling_std_14,
       if(count(sales) OVER w30 = 30, avg(sales) OVER w30, NULL) AS rolling_mean_30,
       if(count(sales) OVER w30 = 30, stddev_samp(sales) OVER w30, NULL) AS rolling_std_30,
       if(count(sales) OVER w60 = 60, avg(sales) OVER w60, NULL) AS rolling_mean_60,
       if(count(sales) OVER w60 = 60, stddev_samp(sales) OVER w60, NULL) AS rolling_std_60
FROM released_grid
WINDOW series AS (PARTITION BY store_id, item_id ORDER BY d),
       w7 AS (series ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING),
       w14 AS (series ROWS BETWEEN 41 PRECEDING AND 28 PRECEDING),
       w30 AS (series ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING),
       w60 AS (series ROWS BETWEEN 87 PRECEDING AND 28 PRECEDING)

SELECT store_id, d, count(*) AS n_series, coalesce(sum(actual.sales), 0)::BIGINT AS sales,
       sum(standing.forecast) AS forecast,
       sqrt(avg((standing.forecast - coalesce(actual.sales, 0)) ** 2)) AS rmse
FROM baseline_forecast AS standing
LEFT JOIN stream_daily_sales AS actual USING (store_id, item_id, d)
WHERE standing.forecast IS NOT NULL
GROUP BY ALL

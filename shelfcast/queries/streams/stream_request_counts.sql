SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS request_hour, status,
       count(DISTINCT request_id) AS n_requests
FROM forecast_requests
JOIN check_requests USING (request_id)
GROUP BY ALL

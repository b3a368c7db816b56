SELECT run_id, store_id, item_id, item_id || '_' || store_id || '_evaluation' AS id,
       d - step AS origin,
       any_value(forecast) FILTER (step = 1) AS f1,
       any_value(forecast) FILTER (step = 2) AS f2,
       any_value(forecast) FILTER (step = 3) AS f3,
       any_value(forecast) FILTER (step = 4) AS f4,
       any_value(forecast) FILTER (step = 5) AS f5,
       any_value(forecast) FILTER (step = 6) AS f6,
       any_value(forecast) FILTER (step = 7) AS f7,
       any_value(forecast) FILTER (step = 8) AS f8,
       any_value(forecast) FILTER (step = 9) AS f9,
       any_value(forecast) FILTER (step = 10) AS f10,
       any_value(forecast) FILTER (step = 11) AS f11,
       any_value(forecast) FILTER (step = 12) AS f12,
       any_value(forecast) FILTER (step = 13) AS f13,
       any_value(forecast) FILTER (step = 14) AS f14,
       any_value(forecast) FILTER (step = 15) AS f15,
       any_value(forecast) FILTER (step = 16) AS f16,
       any_value(forecast) FILTER (step = 17) AS f17,
       any_value(forecast) FILTER (step = 18) AS f18,
       any_value(forecast) FILTER (step = 19) AS f19,
       any_value(forecast) FILTER (step = 20) AS f20,
       any_value(forecast) FILTER (step = 21) AS f21,
       any_value(forecast) FILTER (step = 22) AS f22,
       any_value(forecast) FILTER (step = 23) AS f23,
       any_value(forecast) FILTER (step = 24) AS f24,
       any_value(forecast) FILTER (step = 25) AS f25,
       any_value(forecast) FILTER (step = 26) AS f26,
       any_value(forecast) FILTER (step = 27) AS f27,
       any_value(forecast) FILTER (step = 28) AS f28
FROM past_forecasts
GROUP BY ALL

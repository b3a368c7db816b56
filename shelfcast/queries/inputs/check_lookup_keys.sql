WITH source_rows AS (
    SELECT 'retail_calendar' AS source, [d] AS key, hash(t) AS content FROM retail_calendar t
    UNION ALL SELECT 'state_weather', [state_id, d], hash(t) FROM state_weather t
    UNION ALL SELECT 'weekly_prices', [store_id, item_id, wm_yr_wk::TEXT], hash(t) FROM weekly_prices t
    UNION ALL SELECT 'price_changes', [store_id, item_id, wm_yr_wk::TEXT], hash(t) FROM price_changes t
    UNION ALL SELECT 'past_forecasts', [store_id, item_id, 'd_' || d], hash(t) FROM past_forecasts t
), keys AS (
    SELECT source, key, count(*) AS n_rows, count(DISTINCT content) AS n_versions
    FROM source_rows GROUP BY ALL
), names AS (
    SELECT unnest(
        ['retail_calendar', 'state_weather', 'weekly_prices', 'price_changes', 'past_forecasts']
    ) AS source
), lookups AS (
    SELECT source, CASE source
        WHEN 'retail_calendar' THEN [d]
        WHEN 'state_weather' THEN [state_id, d]
        WHEN 'past_forecasts' THEN [store_id, item_id, d]
        ELSE [store_id, item_id, wm_yr_wk::TEXT] END AS key
    FROM names, sales_wide, retail_calendar
), effects AS (
    SELECT source, count(*) - count(n_rows) AS n_unmatched, sum(n_rows - 1)::BIGINT AS n_extra_rows
    FROM lookups LEFT JOIN keys USING (source, key) GROUP BY source
), counts AS (
    SELECT source, count(key) AS n_keys, count(*) FILTER (n_rows > 1) AS n_repeated,
        count(*) FILTER (n_versions > 1) AS n_conflicting
    FROM names LEFT JOIN keys USING (source) GROUP BY source
)
SELECT counts.*,
    CASE WHEN n_conflicting > 0 THEN 'conflict' WHEN n_repeated > 0 THEN 'copies' ELSE 'unique' END AS status,
    coalesce(n_unmatched, 0) AS n_unmatched, coalesce(n_extra_rows, 0) AS n_extra_rows
FROM counts LEFT JOIN effects USING (source)

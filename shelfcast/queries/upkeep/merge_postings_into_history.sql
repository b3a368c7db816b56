WITH posted AS (
    SELECT store_id, item_id, d, sum(units) AS units FROM counted_postings GROUP BY ALL
)
SELECT store_id, item_id, d,
       if(units IS NULL, sales, coalesce(sales, 0) + units)::BIGINT AS sales,
       if(units IS NULL, 'kept', 'updated') AS outcome
FROM unpivot_sales
LEFT JOIN posted USING (store_id, item_id, d)
UNION ALL
SELECT store_id, item_id, d, sales, 'inserted'
FROM zero_filled_daily_sales

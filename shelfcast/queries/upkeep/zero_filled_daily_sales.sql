SELECT store_id, item_id, d, coalesce(sum(units), 0)::BIGINT AS sales, count(units) AS n_postings
FROM horizon_rows
LEFT JOIN counted_postings USING (store_id, item_id, d)
GROUP BY ALL

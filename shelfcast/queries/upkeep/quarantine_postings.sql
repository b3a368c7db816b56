SELECT posting_id, p.store_id, p.item_id, d, units,
       CASE
           WHEN p.item_id IS NULL OR d IS NULL OR units IS NULL THEN 'missing_value'
           WHEN d NOT BETWEEN 1 AND 1969 THEN 'unknown_day'
           WHEN p.store_id NOT IN (SELECT store_id FROM sales_wide) THEN 'unknown_store'
           ELSE 'unknown_item'
       END AS reason,
       n_copies
FROM (SELECT *, count(*) AS n_copies FROM till_postings GROUP BY ALL) AS p
ANTI JOIN counted_postings USING (posting_id)

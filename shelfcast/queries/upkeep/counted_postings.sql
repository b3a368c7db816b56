SELECT DISTINCT posting_id, store_id, item_id, d, units, posted_at
FROM till_postings
SEMI JOIN sales_wide USING (store_id, item_id)
WHERE units IS NOT NULL AND d BETWEEN 1 AND 1969

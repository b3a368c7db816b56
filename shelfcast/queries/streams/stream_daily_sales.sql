SELECT store_id, item_id, d, sum(units)::BIGINT AS sales, count(*) AS n_postings,
       count(*) FILTER (posted_at::DATE > date) AS n_late
FROM counted_postings
JOIN calendar_days USING (d)
GROUP BY ALL

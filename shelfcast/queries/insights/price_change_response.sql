WITH usable AS (
    SELECT store_id, item_id, dept_id, week_no, sell_price, sum(sales) AS units
    FROM unpivot_sales
    JOIN (SELECT *, dense_rank() OVER (ORDER BY wm_yr_wk) AS week_no FROM calendar_days) USING (d)
    JOIN distinct_prices USING (store_id, item_id, wm_yr_wk)
    WHERE sell_price > 0
    GROUP BY ALL
    HAVING count(sales) = 7
)
SELECT store_id, dept_id, if(later.sell_price > earlier.sell_price, 'up', 'down') AS direction,
       count(*) AS n_changes, avg(later.sell_price / earlier.sell_price) AS mean_price_ratio,
       sum(earlier.units)::BIGINT AS units_before, sum(later.units)::BIGINT AS units_after,
       sum(later.units) / nullif(sum(earlier.units), 0) AS units_ratio
FROM usable AS earlier
JOIN usable AS later USING (store_id, item_id, dept_id)
WHERE later.week_no = earlier.week_no + 1 AND later.sell_price <> earlier.sell_price
GROUP BY ALL

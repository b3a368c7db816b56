SELECT store_id, item_id, place_level, unnest(['all', 'cat', 'dept', 'item']) AS product_level,
       place, unnest(['all', cat_id, dept_id, item_id]) AS product
FROM (
    SELECT store_id, item_id, dept_id, cat_id, unnest(['all', 'state', 'store']) AS place_level,
           unnest(['all', state_id, store_id]) AS place
    FROM sales_wide
)

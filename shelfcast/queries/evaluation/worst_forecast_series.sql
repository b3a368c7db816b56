SELECT run_id, place AS store_id, product AS item_id,
       (row_number() OVER ranking)::INT AS error_rank,
       scaled_error, weight, weight * scaled_error AS contribution
FROM scaled_error_by_node
WHERE place_level = 'store' AND product_level = 'item' AND contribution > 0
WINDOW ranking AS (
    PARTITION BY run_id, place ORDER BY round(weight * scaled_error, 12) DESC, product
)
QUALIFY error_rank <= 10

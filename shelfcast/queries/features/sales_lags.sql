SELECT store_id, item_id, d, sales,
       lag(sales, 28) OVER series AS lag_28,
       lag(sales, 29) OVER series AS lag_29,
       lag(sales, 30) OVER series AS lag_30,
       lag(sales, 31) OVER series AS lag_31,
       lag(sales, 32) OVER series AS lag_32,
       lag(sales, 33) OVER series AS lag_33,
       lag(sales, 34) OVER series AS lag_34,
       lag(sales, 35) OVER series AS lag_35,
       lag(sales, 36) OVER series AS lag_36,
       lag(sales, 37) OVER series AS lag_37,
       lag(sales, 38) OVER series AS lag_38,
       lag(sales, 39) OVER series AS lag_39,
       lag(sales, 40) OVER series AS lag_40,
       lag(sales, 41) OVER series AS lag_41,
       lag(sales, 42) OVER series AS lag_42
FROM released_grid
WINDOW series AS (PARTITION BY store_id, item_id ORDER BY d)

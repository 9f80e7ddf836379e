WITH items AS (
    SELECT sls_ord_num, sls_prd_key AS product, count(*) OVER (PARTITION BY sls_prd_key) AS orders
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    GROUP BY sls_ord_num, sls_prd_key
), pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b
    FROM items AS a JOIN items AS b USING (sls_ord_num)
    WHERE a.product < b.product
    GROUP BY ALL
    HAVING pair_orders >= 3
)
SELECT *, pair_orders / orders_a AS confidence_a_b, pair_orders / orders_b AS confidence_b_a,
       pair_orders * (SELECT count(DISTINCT sls_ord_num) FROM items) / (orders_a * orders_b) AS lift
FROM pairs

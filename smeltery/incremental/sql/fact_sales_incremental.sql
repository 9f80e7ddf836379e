-- uses: fact_sales, sales_orders_merge, customer_keys_stable
WITH merged AS (SELECT * FROM sales_orders_merge WHERE delivered_at IS NOT NULL)
SELECT *, NULL::TIMESTAMP AS delivered_at
FROM fact_sales ANTI JOIN merged ON order_number = sls_ord_num
UNION ALL
SELECT sls_ord_num, product_key, customer_key, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, delivered_at
FROM merged
LEFT JOIN dim_products ON product_number = sls_prd_key
LEFT JOIN customer_keys_stable ON customer_id = sls_cust_id

-- uses: dim_customers, dim_products, fact_sales
WITH checks (check_name, violations) AS (
    SELECT 'customer_key_sequence', count(*) FROM (
        SELECT row_number() OVER () FROM dim_customers EXCEPT SELECT customer_key FROM dim_customers
    )
    UNION ALL SELECT 'product_key_sequence', count(*) FROM (
        SELECT row_number() OVER () FROM dim_products EXCEPT SELECT product_key FROM dim_products
    )
    UNION ALL SELECT 'customer_id_unique', count(*) FROM (
        SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) <> 1
    )
    UNION ALL SELECT 'product_number_unique', count(*) FROM (
        SELECT 1 FROM dim_products GROUP BY product_number HAVING count(product_number) <> 1
    )
    UNION ALL SELECT 'fact_customer_key_missing', count(*) - count(customer_key) FROM fact_sales
    UNION ALL SELECT 'fact_product_key_missing', count(*) - count(product_key) FROM fact_sales
    UNION ALL SELECT 'fact_customer_key_dangling', count(customer_key)
        FROM fact_sales ANTI JOIN dim_customers USING (customer_key)
    UNION ALL SELECT 'fact_product_key_dangling', count(product_key)
        FROM fact_sales ANTI JOIN dim_products USING (product_key)
)
SELECT *, violations = 0 AS passed FROM checks

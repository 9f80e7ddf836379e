-- uses: silver_customers, silver_products, silver_sales
WITH orphans AS (
    SELECT 'customer' AS dimension, sls_cust_id::VARCHAR AS source_key, sls_sales, sls_order_dt
    FROM silver_sales ANTI JOIN silver_customers ON cst_id = sls_cust_id
    UNION ALL
    SELECT 'product', sls_prd_key, sls_sales, sls_order_dt
    FROM silver_sales ANTI JOIN silver_products ON prd_key = sls_prd_key AND prd_end_dt IS NULL
)
SELECT dimension, source_key, count(*) AS line_count,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
       min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
FROM orphans
GROUP BY ALL

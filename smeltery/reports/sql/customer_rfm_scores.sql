-- uses: silver_customers, silver_sales
WITH buyers AS (
    SELECT sls_cust_id AS customer_id,
           (DATE '2025-01-01' - max(sls_order_dt))::INTEGER AS recency_days,
           count(DISTINCT sls_ord_num) AS order_count,
           coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
           count(*) OVER () AS everybody
    FROM silver_sales SEMI JOIN silver_customers ON cst_id = sls_cust_id
    WHERE sls_order_dt < DATE '2025-01-01'
    GROUP BY sls_cust_id
)
SELECT * EXCLUDE (everybody),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everybody)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // everybody)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // everybody)::INTEGER AS m_score
FROM buyers

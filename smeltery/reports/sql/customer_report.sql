-- uses: dim_customers, fact_sales
WITH customers AS (
    SELECT customer_key, customer_id, country,
           year(age(TIMESTAMP '2025-01-01', birthdate))::INTEGER AS age,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT product_key) AS product_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM dim_customers LEFT JOIN fact_sales USING (customer_key)
    GROUP BY ALL
)
SELECT *, sales_amount / nullif(order_count, 0) AS avg_order_value FROM customers

-- uses: dim_products, fact_sales
WITH products AS (
    SELECT product_key, product_number, category, cost,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
           max(order_date) AS last_order_date
    FROM dim_products LEFT JOIN fact_sales USING (product_key)
    GROUP BY ALL
)
SELECT *, if(quantity > 0, sales_amount / quantity, NULL) AS avg_selling_price FROM products

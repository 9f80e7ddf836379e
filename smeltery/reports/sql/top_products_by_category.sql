-- uses: gold_sales_star
WITH yearly AS (
    SELECT year(order_date)::INTEGER AS order_year, category, product_key, product_number,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM gold_sales_star
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_year, category, (row_number() OVER best_first)::INTEGER AS sales_rank,
       product_key, product_number, sales_amount
FROM yearly
WINDOW best_first AS (PARTITION BY order_year, category ORDER BY sales_amount DESC, product_key)
QUALIFY sales_rank <= 10

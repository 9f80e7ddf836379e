-- uses: gold_sales_star
WITH products AS (
    SELECT product_key, product_number, sum(sales_amount) AS amount,
           row_number() OVER best_first AS sales_rank,
           sum(amount) OVER best_first AS so_far,
           sum(amount) OVER () AS total
    FROM gold_sales_star
    WHERE product_key IS NOT NULL
    GROUP BY product_key, product_number
    HAVING amount > 0
    WINDOW best_first AS (ORDER BY sum(sales_amount) DESC, product_key)
)
SELECT product_key, product_number, amount::BIGINT AS sales_amount, sales_rank,
       so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - amount) < 80 * total THEN 'A'
            WHEN 100 * (so_far - amount) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM products

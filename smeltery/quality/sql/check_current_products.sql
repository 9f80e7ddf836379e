-- uses: dim_products, silver_sales
WITH repeated AS (
    SELECT product_number, count(*) AS dimension_rows, count(DISTINCT category_id) AS category_ids
    FROM dim_products
    WHERE product_number IS NOT NULL
    GROUP BY product_number
    HAVING dimension_rows > 1
)
SELECT repeated.*, count(sls_prd_key) AS sales_lines,
       coalesce(sum(sls_sales * (dimension_rows - 1)), 0)::BIGINT AS overstated_amount
FROM repeated LEFT JOIN silver_sales ON sls_prd_key = product_number
GROUP BY ALL

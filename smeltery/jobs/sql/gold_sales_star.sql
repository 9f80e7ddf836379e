-- uses: fact_sales, dim_products, dim_customers
SELECT fact_sales.*, customer_id, country, marital_status, gender, birthdate,
       product_number, category, subcategory, maintenance, cost, product_line
FROM fact_sales
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)

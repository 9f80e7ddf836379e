-- uses: silver_load, dim_customers, dim_products, fact_sales
SELECT 'bronze' AS layer, table_name, bronze_rows AS row_count FROM silver_load
UNION ALL SELECT 'silver', table_name, silver_rows FROM silver_load
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales

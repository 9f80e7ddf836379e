-- uses: silver_customers, silver_products, silver_demographics, silver_locations
-- uses: silver_categories, dim_customers
WITH cells (column_name, found_value) AS (
    SELECT 'cst_marital_status', cst_marital_status FROM silver_customers
    UNION ALL SELECT 'prd_line', prd_line FROM silver_products
    UNION ALL SELECT 'gen', gen FROM silver_demographics
    UNION ALL SELECT 'cntry', cntry FROM silver_locations
    UNION ALL SELECT 'maintenance', maintenance FROM silver_categories
    UNION ALL SELECT 'gender', gender FROM dim_customers
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL ORDER BY ALL NULLS FIRST

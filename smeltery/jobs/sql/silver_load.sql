-- uses: silver_customers, silver_products, silver_sales
-- uses: silver_demographics, silver_locations, silver_categories
WITH bronze (table_name, bronze_rows) AS (
    SELECT 'crm_cust_info', count(*) FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
), silver (table_name, cells) AS (
    SELECT 'crm_cust_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_products
    UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_categories
)
SELECT table_name, bronze_rows, count(cells) AS silver_rows,
       coalesce(sum(len([c FOR c IN cells IF c IS NULL])), 0)::BIGINT AS null_cells,
       coalesce(sum(len([c FOR c IN cells IF c = 'N/A'])), 0)::BIGINT AS na_cells,
       max(cells[-1])::TIMESTAMP AS dwh_create_date
FROM bronze LEFT JOIN silver USING (table_name)
GROUP BY table_name, bronze_rows

-- uses: silver_customers, silver_products
WITH ids (layer, table_name, id_value) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id FROM crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id FROM silver_customers
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_id FROM silver_products
)
SELECT *, count(*) AS row_count FROM ids GROUP BY ALL HAVING id_value IS NULL OR row_count > 1

-- uses: silver_customers, silver_products, silver_categories
WITH cells (layer, table_name, column_name, found_value) AS (
    SELECT 'bronze', 'crm_cust_info', name, value FROM (
        UNPIVOT crm_cust_info ON cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
    )
    UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_key', cst_key FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_prd_info', 'prd_nm', prd_nm FROM silver_products
    UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', name, value FROM (
        UNPIVOT silver_categories ON cat, subcat, maintenance
    )
)
SELECT *, count(*) AS row_count
FROM cells
WHERE found_value LIKE ' %' OR found_value LIKE '% '
GROUP BY ALL

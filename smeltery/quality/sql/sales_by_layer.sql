-- uses: silver_sales
SELECT 'bronze' AS layer, * FROM crm_sales_details
UNION ALL BY NAME
SELECT 'silver' AS layer, * FROM silver_sales

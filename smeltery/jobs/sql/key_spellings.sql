-- uses: silver_customers, silver_products, silver_demographics, silver_locations
-- Every spelling of a text key, and what is left of it without ASCII case and trailing spaces.
SELECT spelling, translate(
    rtrim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
) AS folded
FROM (
    SELECT cst_key AS spelling FROM silver_customers
    UNION SELECT cid FROM silver_demographics
    UNION SELECT cid FROM silver_locations
    UNION SELECT unnest([cat_id, prd_key]) FROM silver_products
    UNION SELECT id FROM erp_px_cat_g1v2
    UNION SELECT sls_prd_key FROM crm_sales_details
)

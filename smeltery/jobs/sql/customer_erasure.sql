-- uses: fact_sales
WITH erased AS (
    SELECT DISTINCT cst_id AS id FROM crm_deletions WHERE cst_id IS NOT NULL
), records (layer, table_name, customer_ref, id, spelling) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id::VARCHAR, cst_id, cst_key FROM crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id, cst_id, cst_key FROM silver_customers
    UNION ALL SELECT 'bronze', 'erp_cust_az12', cid, NULL,
        if(regexp_matches(cid, '[Nn][Aa][Ss]'), cid[4:], cid) FROM erp_cust_az12
    UNION ALL SELECT 'silver', 'erp_cust_az12', cid, NULL, cid FROM silver_demographics
    UNION ALL SELECT 'bronze', 'erp_loc_a101', cid, NULL, replace(cid, '-', '') FROM erp_loc_a101
    UNION ALL SELECT 'silver', 'erp_loc_a101', cid, NULL, cid FROM silver_locations
), numbered AS (
    SELECT *, translate(
        trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS number
    FROM records
), erased_numbers AS (
    SELECT number FROM numbered SEMI JOIN erased USING (id) WHERE number <> ''
    EXCEPT
    SELECT number FROM numbered ANTI JOIN erased USING (id) WHERE layer = 'silver' AND id IS NOT NULL
), remaining AS (
    SELECT layer, table_name, customer_ref, 0 AS amount
    FROM numbered ANTI JOIN erased USING (id)
    WHERE id IS NOT NULL OR (number IN (FROM erased_numbers)) IS NOT TRUE
    UNION ALL SELECT 'bronze', 'crm_sales_details', nullif(sls_cust_id, id), sls_sales
        FROM crm_sales_details LEFT JOIN erased ON id = sls_cust_id
    UNION ALL SELECT 'silver', 'crm_sales_details', nullif(sls_cust_id, id), sls_sales
        FROM silver_sales LEFT JOIN erased ON id = sls_cust_id
    UNION ALL SELECT 'gold', 'dim_customers', customer_key, 0
        FROM dim_customers ANTI JOIN erased ON id = customer_id
    UNION ALL SELECT 'gold', 'dim_customers', -1, 0
    UNION ALL SELECT 'gold', 'fact_sales', if(id IS NULL, customer_key, -1), sales_amount
        FROM fact_sales LEFT JOIN dim_customers USING (customer_key)
        LEFT JOIN erased ON id = customer_id
)
SELECT layer, table_name, customer_ref, count(*) AS row_count,
       coalesce(sum(amount), 0)::BIGINT AS sales_total
FROM remaining
GROUP BY ALL

-- uses: sales_staging_convert, customers_upsert
WITH lines AS (
    SELECT sls_cust_id AS cst_id, TIMESTAMP '-infinity' AS delivered_at FROM crm_sales_details
    UNION ALL SELECT sls_cust_id, delivered_at FROM sales_staging_convert
), arrivals AS (
    SELECT cst_id, min(delivered_at) AS resolved_at FROM crm_cust_delta GROUP BY cst_id
), waiting AS (
    SELECT cst_id, count(*) AS waiting_lines, resolved_at
    FROM lines ANTI JOIN crm_cust_info USING (cst_id) LEFT JOIN arrivals USING (cst_id)
    WHERE cst_id IS NOT NULL AND delivered_at < coalesce(resolved_at, TIMESTAMP 'infinity')
    GROUP BY ALL
)
SELECT cst_id AS customer_id, waiting_lines, resolved_at,
       if(resolved_at IS NULL, 'placeholder', 'resolved') AS status,
       cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name
FROM waiting LEFT JOIN customers_upsert USING (cst_id)

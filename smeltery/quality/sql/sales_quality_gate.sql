-- uses: silver_customers, silver_products, silver_sales
WITH screened AS (
    SELECT * EXCLUDE (dwh_create_date), concat_ws(
        ',',
        if(least(sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity * sls_price,
           NULL, 'amount'),
        if(sls_cust_id IN (SELECT cst_id FROM silver_customers), NULL, 'customer'),
        if(sls_order_dt <= sls_ship_dt AND sls_order_dt <= sls_due_dt, NULL, 'dates'),
        if(sls_prd_key IN (SELECT prd_key FROM silver_products WHERE prd_end_dt IS NULL),
           NULL, 'product')
    ) AS failed
    FROM silver_sales
)
SELECT * EXCLUDE (failed), if(failed = '', 'accepted', 'quarantine') AS destination,
       nullif(failed, '') AS failed_checks
FROM screened

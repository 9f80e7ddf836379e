SELECT * FROM (
    SELECT sls_ord_num, sls_prd_key,
           CASE WHEN regexp_full_match(sls_cust_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(sls_cust_id AS BIGINT) END AS sls_cust_id,
           CASE WHEN regexp_full_match(COLUMNS('.*_dt'), ' *[0-9]{8} *')
                     AND trim(COLUMNS('.*_dt')) NOT LIKE '0000%'
                THEN try_strptime(trim(COLUMNS('.*_dt')), '%Y%m%d')::DATE END AS "\0",
           sls_sales, sls_quantity, sls_price, delivered_at
    FROM crm_sales_staging
)
WHERE sls_order_dt IS NOT NULL

WITH cells (table_name, column_name, record_id, found_date) AS (
    SELECT 'crm_cust_info', 'cst_created_date', cst_id::VARCHAR, cst_created_date FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', name, prd_id::VARCHAR, value FROM (
        UNPIVOT crm_prd_info ON prd_start_dt, prd_end_dt
    )
    UNION ALL SELECT 'crm_sales_details', name, sls_ord_num, value FROM (
        UNPIVOT crm_sales_details ON sls_order_dt, sls_ship_dt, sls_due_dt
    )
    UNION ALL SELECT 'erp_cust_az12', 'bdate', cid, bdate FROM erp_cust_az12
)
SELECT * FROM cells WHERE found_date IN ('1899-12-30', '1900-01-01', '1970-01-01', '9999-12-31')

SELECT * REPLACE (nullif(prd_end_dt, DATE '1900-01-01') AS prd_end_dt) FROM crm_prd_info

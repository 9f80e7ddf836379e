WITH cells (column_name, raw_value) AS (
    SELECT 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'cntry', cntry FROM erp_loc_a101
), coded AS (
    SELECT *, lower(trim(coalesce(raw_value, ''), ' ')) AS trimmed,
           if(column_name IN ('gen', 'cntry'), rtrim(replace(trimmed, chr(13), ''), ' '), trimmed)
               AS code
    FROM cells
), meanings (column_name, code, meaning) AS (
    VALUES ('cst_marital_status', 'm', 'Married'), ('cst_marital_status', 's', 'Single'),
           ('cst_gndr', 'm', 'Male'), ('cst_gndr', 'f', 'Female'),
           ('prd_line', 'm', 'Mountain'), ('prd_line', 'r', 'Road'),
           ('prd_line', 's', 'Other Sales'), ('prd_line', 't', 'Touring'),
           ('gen', 'f', 'Female'), ('gen', 'female', 'Female'),
           ('gen', 'm', 'Male'), ('gen', 'male', 'Male'),
           ('cntry', 'de', 'Germany'), ('cntry', 'us', 'United States'),
           ('cntry', 'usa', 'United States'), ('cntry', '', 'N/A')
)
SELECT column_name, raw_value,
       coalesce(meaning, if(column_name = 'cntry', NULL, 'N/A')) AS clean_value,
       count(*) AS row_count
FROM coded LEFT JOIN meanings USING (column_name, code)
GROUP BY ALL

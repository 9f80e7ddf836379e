SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE WHEN cst_marital_status SIMILAR TO ' *[Mm] *' THEN 'Married'
            WHEN cst_marital_status SIMILAR TO ' *[Ss] *' THEN 'Single'
            ELSE 'N/A' END AS cst_marital_status,
       CASE WHEN cst_gndr SIMILAR TO ' *[Mm] *' THEN 'Male'
            WHEN cst_gndr SIMILAR TO ' *[Ff] *' THEN 'Female'
            ELSE 'N/A' END AS cst_gndr,
       cst_created_date,
       TIMESTAMP '2025-01-01' AS dwh_create_date
FROM (
    SELECT DISTINCT ON (cst_id) *
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
    ORDER BY cst_created_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
             cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
)

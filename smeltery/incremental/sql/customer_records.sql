-- Every stored and delivered customer record, standardized and ranked from the newest down.
SELECT * REPLACE (
           trim(raw.cst_firstname, ' ') AS cst_firstname,
           trim(raw.cst_lastname, ' ') AS cst_lastname,
           CASE WHEN raw.cst_marital_status SIMILAR TO ' *[Mm] *' THEN 'Married'
                WHEN raw.cst_marital_status SIMILAR TO ' *[Ss] *' THEN 'Single'
                ELSE 'N/A' END AS cst_marital_status,
           CASE WHEN raw.cst_gndr SIMILAR TO ' *[Mm] *' THEN 'Male'
                WHEN raw.cst_gndr SIMILAR TO ' *[Ff] *' THEN 'Female'
                ELSE 'N/A' END AS cst_gndr
       ),
       row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_created_date DESC NULLS LAST, delivered_at DESC NULLS LAST,
                    cst_key NULLS FIRST, raw.cst_firstname NULLS FIRST,
                    raw.cst_lastname NULLS FIRST, raw.cst_marital_status NULLS FIRST,
                    raw.cst_gndr NULLS FIRST
       ) AS age_rank
FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_delta) AS raw
WHERE cst_id IS NOT NULL

-- uses: silver_customers, silver_demographics, silver_locations
SELECT cst_id AS customer_id, cst_key AS customer_number,
       cst_firstname AS first_name, cst_lastname AS last_name,
       (
           SELECT cntry FROM silver_locations WHERE cid = cst_key AND cntry <> 'N/A'
           GROUP BY cntry ORDER BY count(*) DESC, cntry LIMIT 1
       ) AS country,
       cst_marital_status AS marital_status,
       coalesce(nullif(cst_gndr, 'N/A'), (
           SELECT gen FROM silver_demographics WHERE cid = cst_key AND gen <> 'N/A'
           GROUP BY gen ORDER BY count(*) DESC, gen LIMIT 1
       ), 'N/A') AS gender,
       (
           SELECT bdate FROM silver_demographics WHERE cid = cst_key AND bdate IS NOT NULL
           GROUP BY bdate ORDER BY count(*) DESC, bdate LIMIT 1
       ) AS birthdate,
       cst_created_date AS create_date
FROM silver_customers

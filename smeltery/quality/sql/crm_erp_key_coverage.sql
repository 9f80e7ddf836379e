-- uses: silver_customers, silver_demographics, silver_locations
WITH numbers (source, customer_number) AS (
    SELECT 'crm', cst_key FROM silver_customers
    UNION ALL SELECT 'demographics', cid FROM silver_demographics
    UNION ALL SELECT 'locations', cid FROM silver_locations
)
SELECT customer_number,
       count(*) FILTER (source = 'crm') AS crm_rows,
       count(*) FILTER (source = 'demographics') AS demographic_rows,
       count(*) FILTER (source = 'locations') AS location_rows,
       count(*) OVER (PARTITION BY translate(
           trim(customer_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
       )) > 1 AS near_match
FROM numbers
WHERE customer_number IS NOT NULL
GROUP BY customer_number
QUALIFY (crm_rows, demographic_rows, location_rows) <> (1, 1, 1)

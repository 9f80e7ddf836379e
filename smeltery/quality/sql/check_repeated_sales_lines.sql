SELECT sls_ord_num, sls_prd_key, count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
       line_count - distinct_lines AS exact_repeats
FROM crm_sales_details AS line
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY sls_ord_num, sls_prd_key
HAVING line_count > 1

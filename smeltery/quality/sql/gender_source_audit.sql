-- uses: silver_customers, silver_demographics
SELECT cst_gndr AS crm_gender, gen AS erp_gender,
       coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A') AS gender,
       list_has_all([cst_gndr, gen], ['Male', 'Female']) AS conflict,
       count(DISTINCT cst_id) AS customers
FROM silver_customers LEFT JOIN silver_demographics ON cid = cst_key
GROUP BY ALL

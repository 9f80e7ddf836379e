-- uses: silver_demographics
WITH birthdates AS (
    SELECT 'bronze' AS layer, bdate FROM erp_cust_az12
    UNION ALL SELECT 'silver', bdate FROM silver_demographics
)
SELECT layer, bdate,
       CASE WHEN bdate < DATE '1924-01-01' THEN 'too_old'
            WHEN bdate > DATE '2025-01-01' THEN 'future' END AS problem,
       count(*) AS row_count
FROM birthdates
WHERE problem IS NOT NULL
GROUP BY ALL

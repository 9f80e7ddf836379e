-- uses: silver_sales, repaired_deliveries
SELECT * EXCLUDE (dwh_create_date), NULL::TIMESTAMP AS delivered_at
FROM silver_sales ANTI JOIN repaired_deliveries USING (sls_ord_num)
UNION ALL
SELECT * FROM repaired_deliveries
WHERE sls_ord_num IS NOT NULL
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY sls_ord_num)

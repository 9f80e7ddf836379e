-- uses: silver_products
SELECT prd_id, cat_id, prd_key, prd_nm
FROM silver_products
WHERE cat_id <> ALL (SELECT id FROM erp_px_cat_g1v2)

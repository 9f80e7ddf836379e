-- uses: products_by_layer
SELECT layer, prd_id, prd_key, prd_start_dt, prd_end_dt
FROM products_by_layer
WHERE prd_end_dt < prd_start_dt

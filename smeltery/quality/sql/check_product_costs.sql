-- uses: products_by_layer
SELECT layer, prd_id, prd_key, prd_start_dt, prd_cost
FROM products_by_layer
WHERE (prd_cost >= 0) IS NOT TRUE

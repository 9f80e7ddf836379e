-- uses: sales_by_layer
SELECT DISTINCT layer, sls_sales, sls_quantity, sls_price
FROM sales_by_layer
WHERE (
    least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity * sls_price
) IS NOT TRUE
ORDER BY ALL NULLS FIRST

-- uses: silver_sales, silver_products
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date,
       sls_quantity AS quantity, sls_sales AS sales_amount, prd_id AS product_id,
       cat_id AS category_id, prd_start_dt AS version_start, prd_cost AS unit_cost
FROM (SELECT *, row_number() OVER () AS line FROM silver_sales)
LEFT JOIN silver_products
       ON prd_key = sls_prd_key
      AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
QUALIFY 1 = row_number() OVER (
    PARTITION BY line
    ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC, cat_id DESC
)

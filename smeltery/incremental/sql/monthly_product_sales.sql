-- uses: sales_orders_merge
SELECT date_trunc('month', sls_ship_dt)::DATE AS ship_month, sls_prd_key AS product_number,
       count(*) AS line_count, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM sales_orders_merge
GROUP BY ship_month, product_number

-- uses: sales_orders_merge
SELECT sls_order_dt AS order_date, count(DISTINCT sls_ord_num) AS order_count,
       count(*) AS line_count, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM sales_orders_merge
WHERE delivered_at IS NOT NULL
GROUP BY sls_order_dt

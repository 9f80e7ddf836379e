-- uses: sales_by_layer
SELECT layer, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       (sls_order_dt > sls_ship_dt) IS TRUE AS order_after_ship,
       (sls_order_dt > sls_due_dt) IS TRUE AS order_after_due,
       (sls_ship_dt > sls_due_dt) IS TRUE AS ship_after_due
FROM sales_by_layer
WHERE order_after_ship OR order_after_due OR ship_after_due

-- uses: sales_orders_merge
SELECT * FROM sales_orders_merge ANTI JOIN crm_deletions USING (sls_ord_num)

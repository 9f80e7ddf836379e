-- uses: silver_products
WITH RECURSIVE items AS (
    SELECT DISTINCT sls_ord_num, cat_id
    FROM crm_sales_details JOIN silver_products ON prd_key = sls_prd_key
    WHERE prd_end_dt IS NULL AND sls_ord_num IS NOT NULL
), contained (sls_ord_num, ids, order_count, all_orders) AS (
    SELECT sls_ord_num, [cat_id], 0::BIGINT, (SELECT count(DISTINCT sls_ord_num) FROM items)
    FROM items
    UNION ALL
    SELECT sls_ord_num, list_append(ids, cat_id),
           count(*) OVER (PARTITION BY ids, cat_id) AS orders, all_orders
    FROM contained JOIN items USING (sls_ord_num)
    WHERE cat_id > ids[-1]
    QUALIFY orders >= 10 AND orders * 1000 >= all_orders
)
SELECT DISTINCT array_to_string(ids, '|') AS category_set, len(ids)::INTEGER AS set_size,
       order_count, order_count / all_orders AS support
FROM contained
WHERE len(ids) > 1

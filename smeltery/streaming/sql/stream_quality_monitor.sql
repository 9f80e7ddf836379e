-- uses: silver_products
WITH lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(COLUMNS('sls_(.*)_dt'), ' *[0-9]{8} *')
                     AND trim(COLUMNS('sls_(.*)_dt')) NOT LIKE '0000%'
                THEN try_strptime(trim(COLUMNS('sls_(.*)_dt')), '%Y%m%d')::DATE END AS "\1_date",
           regexp_full_match(sls_cust_id, ' *[+-]?[0-9]+ *')
               AND try_cast(sls_cust_id AS BIGINT) IS NOT NULL AS good_customer,
           least(sls_quantity, sls_price) > 0
               AND sls_sales = sls_quantity * sls_price::BIGINT AS good_amount,
           sls_prd_key IN (SELECT prd_key FROM silver_products) AS known_product
    FROM crm_sales_staging
)
SELECT delivered_at, count(*) AS line_count,
       count(*) FILTER (order_date IS NULL) AS bad_order_dates,
       count(*) FILTER (good_customer IS NOT TRUE) AS bad_customer_ids,
       count(*) FILTER (good_amount IS NOT TRUE) AS bad_amounts,
       count(*) FILTER (known_product IS NOT TRUE) AS unknown_products,
       count(*) FILTER (ship_date < delivered_at::DATE - 7) AS late_lines
FROM lines
GROUP BY delivered_at

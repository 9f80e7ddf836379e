-- uses: silver_sales, silver_customers
WITH active AS (
    SELECT sls_cust_id AS customer_id, date_trunc('month', sls_order_dt)::DATE AS snapshot_month,
           count(DISTINCT sls_ord_num) AS orders, sum(sls_sales) AS amount
    FROM silver_sales SEMI JOIN silver_customers ON cst_id = sls_cust_id
    WHERE sls_order_dt < DATE '2025-01-01'
    GROUP BY ALL
), calendar (customer_id, snapshot_month) AS (
    SELECT customer_id, unnest(generate_series(
        min(snapshot_month), (SELECT max(snapshot_month) FROM active), INTERVAL 1 MONTH
    ))::DATE
    FROM active
    GROUP BY customer_id
)
SELECT customer_id, snapshot_month, coalesce(orders, 0) AS order_count,
       coalesce(amount, 0)::BIGINT AS sales_amount,
       (sum(sales_amount) OVER (so_far ROWS 11 PRECEDING))::BIGINT AS trailing_amount,
       (sum(sales_amount) OVER so_far)::BIGINT AS lifetime_amount,
       datediff('month', max(if(orders IS NULL, NULL, snapshot_month)) OVER so_far, snapshot_month)
           ::INT AS months_idle
FROM calendar LEFT JOIN active USING (customer_id, snapshot_month)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY snapshot_month)

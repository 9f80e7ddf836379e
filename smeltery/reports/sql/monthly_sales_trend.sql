-- uses: fact_sales
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY order_month
)
SELECT months.*,
       (sum(months.sales_amount) OVER (ORDER BY months.order_month))::BIGINT AS running_amount,
       earlier.sales_amount AS prior_year_amount,
       (months.sales_amount - earlier.sales_amount) / nullif(earlier.sales_amount, 0) AS growth
FROM months
LEFT JOIN months AS earlier ON earlier.order_month + INTERVAL 1 YEAR = months.order_month

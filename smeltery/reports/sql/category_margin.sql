-- uses: fact_sales_point_in_time
WITH totals AS (
    SELECT year(order_date)::INTEGER AS order_year, category_id, count(*) AS line_count,
           sum(sales_amount)::BIGINT AS sales_amount,
           sum(quantity::BIGINT * unit_cost)::BIGINT AS cost_amount,
           count(*) FILTER (unit_cost = 0) AS zero_cost_lines
    FROM fact_sales_point_in_time
    WHERE version_start IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL
    GROUP BY order_year, category_id
)
SELECT *, sales_amount - cost_amount AS margin, margin / nullif(sales_amount, 0) AS margin_rate
FROM totals

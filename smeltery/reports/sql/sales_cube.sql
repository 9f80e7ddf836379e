-- uses: gold_sales_star
SELECT grouping_id(order_year, country, gender, category)::INTEGER AS rolled_up,
       order_year, country, gender, category,
       count(*) AS line_count, count(DISTINCT order_number) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM gold_sales_star)
GROUP BY CUBE (order_year, country, gender, category)
HAVING line_count > 0

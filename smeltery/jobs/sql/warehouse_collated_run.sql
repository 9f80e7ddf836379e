-- uses: gold_sales_star
-- replaces: silver_products by collated_products
-- replaces: silver_sales by collated_sales
-- replaces: silver_demographics by collated_demographics
-- replaces: silver_locations by collated_locations
-- replaces: silver_categories by collated_categories
SELECT * FROM gold_sales_star

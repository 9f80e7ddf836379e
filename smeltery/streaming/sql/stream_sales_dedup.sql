-- uses: sales_staging_convert
SELECT DISTINCT * EXCLUDE (delivered_at) FROM sales_staging_convert

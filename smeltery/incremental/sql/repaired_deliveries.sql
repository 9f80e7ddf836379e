-- uses: sales_staging_convert
SELECT * EXCLUDE (implied) REPLACE (
           sls_ship_dt - 7 AS sls_order_dt,
           if(sls_sales > 0 AND (sls_sales = implied) IS NOT FALSE, sls_sales, implied)
               AS sls_sales,
           if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price
       )
FROM (SELECT *, sls_quantity * abs(sls_price::BIGINT) AS implied FROM sales_staging_convert)

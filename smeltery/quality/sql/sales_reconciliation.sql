-- uses: silver_sales, fact_sales
WITH bronze AS (
    SELECT date_trunc('month', sls_ship_dt)::DATE AS ship_month,
           count(*) AS bronze_lines,
           coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount,
           count(*) FILTER (if(implied IS NULL, sls_sales <= 0, sls_sales IS DISTINCT FROM implied))
               AS amounts_repaired,
           count(*) FILTER ((sls_price > 0) IS NOT TRUE AND sls_price IS DISTINCT FROM per_unit)
               AS prices_repaired,
           count(*) FILTER (sls_order_dt IS DISTINCT FROM sls_ship_dt - 7) AS dates_repaired
    FROM (
        SELECT *, sls_quantity * abs(sls_price::BIGINT) AS implied,
               sls_sales::BIGINT // nullif(sls_quantity, 0) AS per_unit
        FROM crm_sales_details
    )
    GROUP BY ALL
), silver AS (
    SELECT date_trunc('month', sls_ship_dt) AS silver_month,
           coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM silver_sales
    GROUP BY ALL
), fact AS (
    SELECT date_trunc('month', shipping_date) AS fact_month, count(*) AS fact_rows,
           coalesce(sum(sales_amount), 0)::BIGINT AS fact_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT ship_month, bronze_lines, bronze_amount, silver_amount,
       amounts_repaired, prices_repaired, dates_repaired, fact_rows, fact_amount
FROM bronze
JOIN silver ON silver_month IS NOT DISTINCT FROM ship_month
JOIN fact ON fact_month IS NOT DISTINCT FROM ship_month

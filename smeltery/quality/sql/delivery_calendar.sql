WITH delivered (table_name, night) AS (
    SELECT 'crm_cust_delta', delivered_at::DATE FROM crm_cust_delta
    UNION ALL SELECT 'crm_prd_delta', delivered_at::DATE FROM crm_prd_delta
    UNION ALL SELECT 'crm_sales_staging', delivered_at::DATE FROM crm_sales_staging
), counted AS (
    SELECT table_name, night, count(*) AS row_count FROM delivered GROUP BY ALL
), calendar AS (
    SELECT unnest(['crm_cust_delta', 'crm_prd_delta', 'crm_sales_staging']) AS table_name, night
    FROM (
        SELECT unnest(generate_series(min(night), max(night), INTERVAL 1 DAY))::DATE AS night
        FROM delivered
    )
), nights AS (
    SELECT table_name, night, coalesce(row_count, 0) AS row_count, (
        SELECT avg(row_count) FROM (
            SELECT row_count FROM counted AS earlier
            WHERE earlier.table_name = calendar.table_name AND earlier.night < calendar.night
            ORDER BY earlier.night DESC LIMIT 7
        )
    ) AS usual_rows
    FROM calendar LEFT JOIN counted USING (table_name, night)
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN row_count < usual_rows / 2 THEN 'low'
            WHEN row_count > usual_rows * 2 THEN 'high'
            ELSE 'usual' END AS verdict
FROM nights

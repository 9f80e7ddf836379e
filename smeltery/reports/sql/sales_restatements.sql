-- uses: silver_sales, repaired_deliveries
WITH delivered AS (
    SELECT * FROM repaired_deliveries WHERE sls_ord_num IS NOT NULL
), lines AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, coalesce(sls_sales, 0) AS amount,
           coalesce(line.delivered_at, '-infinity') AS added,
           (SELECT coalesce(min(later.delivered_at), 'infinity') FROM delivered AS later
            WHERE later.sls_ord_num = line.sls_ord_num
              AND later.delivered_at > coalesce(line.delivered_at, '-infinity')) AS removed
    FROM (SELECT * FROM silver_sales UNION ALL BY NAME SELECT * FROM delivered) AS line
)
SELECT delivered_at, order_month,
       count(*) FILTER (removed = delivered_at) AS lines_removed,
       count(*) FILTER (added = delivered_at) AS lines_added,
       sum(if(removed = delivered_at, amount, 0))::BIGINT AS amount_removed,
       sum(if(added = delivered_at, amount, 0))::BIGINT AS amount_added,
       sum(if(added <= delivered_at AND delivered_at < removed, amount, 0))::BIGINT AS amount_after
FROM (SELECT DISTINCT delivered_at FROM delivered), lines
GROUP BY delivered_at, order_month
HAVING lines_removed + lines_added > 0

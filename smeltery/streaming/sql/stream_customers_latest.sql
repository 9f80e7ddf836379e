-- uses: customer_records
SELECT * EXCLUDE (age_rank), count(*) OVER (PARTITION BY cst_id) AS records_seen
FROM customer_records
WHERE delivered_at IS NOT NULL
QUALIFY age_rank = min(age_rank) OVER (PARTITION BY cst_id)

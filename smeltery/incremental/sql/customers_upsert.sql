-- uses: customer_records
SELECT * EXCLUDE (age_rank) FROM customer_records WHERE age_rank = 1

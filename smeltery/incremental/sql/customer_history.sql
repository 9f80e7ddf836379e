-- uses: customer_records
WITH daily AS (
    SELECT DISTINCT ON (cst_id, cst_created_date) *,
           [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM customer_records
    WHERE cst_created_date IS NOT NULL
    ORDER BY age_rank
), changes AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_created_date)
)
SELECT cst_id, (row_number() OVER by_day)::INTEGER AS version_no,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_created_date AS valid_from, lead(cst_created_date) OVER by_day - 1 AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY cst_id ORDER BY cst_created_date)

-- uses: silver_customers, silver_demographics, silver_locations
WITH matches AS (
    SELECT cst_id, cst_key,
           (SELECT count(*) FROM silver_demographics WHERE cid = cst_key) AS demographic_rows,
           (SELECT count(*) FROM silver_locations WHERE cid = cst_key) AS location_rows
    FROM silver_customers
)
SELECT *, greatest(demographic_rows, 1) * greatest(location_rows, 1) AS joined_rows
FROM matches
WHERE joined_rows > 1

-- uses: dim_customers, customers_upsert, silver_demographics, silver_locations
WITH refreshed AS (
    SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
           cst_lastname AS last_name, cntry AS country, cst_marital_status AS marital_status,
           coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A') AS gender, bdate AS birthdate,
           cst_created_date AS create_date,
           row_number() OVER (ORDER BY cst_id, cntry NULLS FIRST, gender, bdate NULLS FIRST)
               AS customer_key
    FROM customers_upsert
    LEFT JOIN silver_demographics ON silver_demographics.cid = cst_key
    LEFT JOIN silver_locations ON silver_locations.cid = cst_key
), compared AS (
    SELECT customer_id, o.customer_key AS old_key, n.customer_key AS new_key, concat_ws(
        ',',
        if(o.customer_number IS DISTINCT FROM n.customer_number, 'customer_number', NULL),
        if(o.first_name IS DISTINCT FROM n.first_name, 'first_name', NULL),
        if(o.last_name IS DISTINCT FROM n.last_name, 'last_name', NULL),
        if(o.country IS DISTINCT FROM n.country, 'country', NULL),
        if(o.marital_status IS DISTINCT FROM n.marital_status, 'marital_status', NULL),
        if(o.gender IS DISTINCT FROM n.gender, 'gender', NULL),
        if(o.birthdate IS DISTINCT FROM n.birthdate, 'birthdate', NULL),
        if(o.create_date IS DISTINCT FROM n.create_date, 'create_date', NULL)
    ) AS differing
    FROM (SELECT DISTINCT ON (customer_id) * FROM refreshed ORDER BY customer_key) AS n
    LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM dim_customers ORDER BY customer_key) AS o
        USING (customer_id)
)
SELECT customer_id,
       CASE WHEN old_key IS NULL THEN 'new'
            WHEN differing <> '' THEN 'changed'
            WHEN old_key <> new_key THEN 'renumbered' END AS change_type,
       old_key, new_key, if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change_type IS NOT NULL

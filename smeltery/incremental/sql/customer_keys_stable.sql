-- uses: dim_customers
SELECT customer_id, min(customer_key) AS customer_key, NULL::TIMESTAMP AS first_delivered_at
FROM dim_customers
GROUP BY customer_id
UNION ALL
SELECT cst_id,
       (SELECT count(*) FROM dim_customers)
           + row_number() OVER (ORDER BY min(delivered_at), cst_id),
       min(delivered_at)
FROM crm_cust_delta ANTI JOIN dim_customers ON customer_id = cst_id
WHERE cst_id IS NOT NULL
GROUP BY cst_id

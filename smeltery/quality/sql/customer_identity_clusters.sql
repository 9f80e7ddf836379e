WITH RECURSIVE uses AS (
    SELECT DISTINCT cst_id, nullif(translate(
        trim(cst_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '') AS number
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
), reachable (customer_id, other_id) AS (
    SELECT cst_id, cst_id FROM uses
    UNION
    SELECT customer_id, there.cst_id
    FROM reachable
    JOIN uses AS here ON here.cst_id = other_id
    JOIN uses AS there ON there.number = here.number
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id

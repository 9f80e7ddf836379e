-- uses: silver_customers, silver_demographics
-- DuckDB's own edit distance counts bytes, so each position is tried for the one edit instead.
WITH people AS (
    SELECT DISTINCT cst_id, bdate, [
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR name IN [cst_firstname, cst_lastname]
    ] AS names
    FROM silver_customers JOIN silver_demographics ON cid = cst_key
    WHERE bdate >= DATE '1924-01-01' AND cst_firstname <> '' AND cst_lastname <> ''
), compared AS (
    SELECT one.cst_id AS customer_id_a, other.cst_id AS customer_id_b, bdate,
           unnest(['first', 'last']) AS name, unnest(one.names) AS a, unnest(other.names) AS b
    FROM people AS one JOIN people AS other USING (bdate)
    WHERE one.cst_id < other.cst_id
)
SELECT customer_id_a, customer_id_b, min(bdate) AS birthdate,
       (max(a <> b) FILTER (name = 'first'))::INTEGER AS first_name_edits,
       (max(a <> b) FILTER (name = 'last'))::INTEGER AS last_name_edits
FROM compared
WHERE list_bool_or([
    a[:n] = b[:n] AND (a[n + 2:] IN (b[n + 1:], b[n + 2:]) OR a[n + 1:] = b[n + 2:])
    FOR n IN range(least(length(a), length(b)) + 1)
])
GROUP BY customer_id_a, customer_id_b
HAVING count(DISTINCT name) = 2

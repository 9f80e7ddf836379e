SELECT prd_id,
       translate(raw.prd_key[:5], '-', '_') AS cat_id,
       raw.prd_key[7:] AS prd_key,
       prd_nm,
       coalesce(raw.prd_cost, 0) AS prd_cost,
       CASE WHEN raw.prd_line SIMILAR TO ' *[Mm] *' THEN 'Mountain'
            WHEN raw.prd_line SIMILAR TO ' *[Rr] *' THEN 'Road'
            WHEN raw.prd_line SIMILAR TO ' *[Ss] *' THEN 'Other Sales'
            WHEN raw.prd_line SIMILAR TO ' *[Tt] *' THEN 'Touring'
            ELSE 'N/A' END AS prd_line,
       prd_start_dt,
       lead(prd_start_dt) OVER history - 1 AS prd_end_dt,
       TIMESTAMP '2025-01-01' AS dwh_create_date
FROM crm_prd_info AS raw
WINDOW history AS (
    PARTITION BY translate(
        rtrim(raw.prd_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
             raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST, raw.prd_key
)

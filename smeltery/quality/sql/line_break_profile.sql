WITH cells (column_name, raw_value) AS (
    SELECT 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'cntry', cntry FROM erp_loc_a101
    UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2
)
SELECT *,
       CASE WHEN contains(raw_value, chr(13)) THEN 'Has CR'
            WHEN contains(raw_value, chr(10)) THEN 'Has LF'
            ELSE 'Clean' END AS line_break_check,
       count(*) AS row_count
FROM cells
GROUP BY ALL

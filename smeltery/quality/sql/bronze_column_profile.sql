WITH tables (table_name, record) AS (
    SELECT 'crm_cust_info', to_json(t) FROM crm_cust_info AS t
    UNION ALL SELECT 'crm_prd_info', to_json(t) FROM crm_prd_info AS t
    UNION ALL SELECT 'crm_sales_details', to_json(t) FROM crm_sales_details AS t
    UNION ALL SELECT 'erp_cust_az12', to_json(t) FROM erp_cust_az12 AS t
    UNION ALL SELECT 'erp_loc_a101', to_json(t) FROM erp_loc_a101 AS t
    UNION ALL SELECT 'erp_px_cat_g1v2', to_json(t) FROM erp_px_cat_g1v2 AS t
), cells AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, record IS NOT NULL AS is_row,
           record ->> column_name AS text,
           CASE WHEN data_type IN ('INTEGER', 'BIGINT') THEN text::BIGINT END AS number
    FROM information_schema.columns LEFT JOIN tables USING (table_name)
    WHERE table_name IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details',
                         'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2')
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
       row_count - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       coalesce(min(number)::VARCHAR, min(text)) AS min_value,
       coalesce(max(number)::VARCHAR, max(text)) AS max_value,
       if(is_text, max(length(text))::INTEGER, NULL) AS max_length,
       if(is_text, count(*) FILTER (length(text) > 50), NULL) AS over_length_count
FROM cells
GROUP BY table_name, column_name, is_text

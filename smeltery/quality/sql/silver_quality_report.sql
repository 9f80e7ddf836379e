-- uses: check_primary_keys, check_product_costs, check_validity_periods, check_compact_dates
-- uses: check_date_sequence, check_sales_identity, check_birthdate_range
-- uses: silver_customers, silver_products, silver_categories
WITH checks (check_name, violations) AS (
    SELECT 'customer_id', count(*) FROM check_primary_keys
        WHERE layer = 'silver' AND table_name = 'crm_cust_info'
    UNION ALL SELECT 'product_id', count(*) FROM check_primary_keys
        WHERE layer = 'silver' AND table_name = 'crm_prd_info'
    UNION ALL SELECT 'customer_key_spaces', count(*) FROM silver_customers
        WHERE regexp_matches(cst_key, '^ | \z')
    UNION ALL SELECT 'product_name_spaces', count(*) FROM silver_products
        WHERE regexp_matches(prd_nm, '^ | \z')
    UNION ALL SELECT 'category_spaces', count(*) FROM silver_categories
        WHERE list_bool_or([regexp_matches(text, '^ | \z') FOR text IN [cat, subcat, maintenance]])
    UNION ALL SELECT 'product_cost', count(*) FROM check_product_costs WHERE layer = 'silver'
    UNION ALL SELECT 'product_period', count(*) FROM check_validity_periods WHERE layer = 'silver'
    UNION ALL SELECT 'due_date', coalesce(sum(row_count), 0)::BIGINT FROM check_compact_dates
        WHERE column_name = 'sls_due_dt'
    UNION ALL SELECT 'date_order', count(*) FROM check_date_sequence
        WHERE layer = 'silver' AND (order_after_ship OR order_after_due)
    UNION ALL SELECT 'sales_identity', count(*) FROM check_sales_identity WHERE layer = 'silver'
    UNION ALL SELECT 'birthdate_range', count(*) FROM check_birthdate_range WHERE layer = 'silver'
)
SELECT *, violations = 0 AS passed FROM checks

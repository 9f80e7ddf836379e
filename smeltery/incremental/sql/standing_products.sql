-- uses: products_history_merge
-- replaces: crm_prd_info by standing_stored_versions
-- replaces: crm_prd_delta by standing_delivered_versions
SELECT * FROM products_history_merge

-- uses: customers_upsert
SELECT * FROM customers_upsert ANTI JOIN crm_deletions USING (cst_id)

SELECT * FROM main.crm_prd_info ANTI JOIN crm_deletions USING (prd_id)

SELECT * FROM main.crm_prd_delta ANTI JOIN crm_deletions USING (prd_id)

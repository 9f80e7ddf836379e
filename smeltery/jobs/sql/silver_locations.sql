-- uses: silver_locations_keep_unmapped
SELECT cid, if(mapped, cntry, NULL) AS cntry, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM silver_locations_keep_unmapped

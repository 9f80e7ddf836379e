-- uses: silver_sales, collated_products, key_spellings
-- Each line under every spelling that a current product has for its number.
SELECT silver_sales.* REPLACE (other.spelling AS sls_prd_key)
FROM silver_sales
LEFT JOIN key_spellings AS own ON own.spelling = sls_prd_key
LEFT JOIN (
    FROM key_spellings
    WHERE spelling IN (SELECT prd_key FROM collated_products WHERE prd_end_dt IS NULL)
) AS other USING (folded)

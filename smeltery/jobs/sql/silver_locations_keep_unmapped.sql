WITH named AS (
    SELECT cid,
           coalesce(rtrim(replace(trim(cntry, ' '), chr(13), ''), ' '), '') AS cleaned,
           MAP {'de': 'Germany', 'us': 'United States', 'usa': 'United States', '': 'N/A'}
               [lower(cleaned)] AS name
    FROM erp_loc_a101
)
SELECT replace(cid, '-', '') AS cid, coalesce(name, cleaned) AS cntry, name IS NOT NULL AS mapped
FROM named

-- uses: triaged_lines
SELECT file_name, feed, count(outcome) AS data_lines,
       count(*) FILTER (outcome = 'rejected') AS rejected_lines,
       count(*) FILTER (outcome = 'dropped') AS dropped_lines,
       count(*) FILTER (outcome = 'loaded') AS loaded_rows
FROM (SELECT DISTINCT file_name, feed FROM feed_lines)
LEFT JOIN triaged_lines USING (file_name, feed)
WHERE feed IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details',
               'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2')
GROUP BY file_name, feed

SELECT if(regexp_matches(cid, '[Nn][Aa][Ss]'), cid[4:], cid) AS cid,
       if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
       coalesce(
           MAP {'f': 'Female', 'female': 'Female', 'm': 'Male', 'male': 'Male'}
               [lower(rtrim(replace(trim(gen, ' '), chr(13), ''), ' '))],
           'N/A'
       ) AS gen,
       TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_cust_az12

-- Every data line, split, with the reason to reject it. A feed's layout has a letter per column:
-- L for a 64-bit and I for a 32-bit number, D for a date and T for text.
WITH layouts (feed, layout) AS (
    VALUES ('crm_cust_info', 'LTTTTTD'), ('crm_prd_info', 'LTTITDD'),
           ('crm_sales_details', 'TTTTTTIII'), ('erp_cust_az12', 'TDT'),
           ('erp_px_cat_g1v2', 'TTTT'), ('erp_loc_a101', 'TT')
), lines AS (
    SELECT file_name, feed, layout, regexp_replace(line_text, '\r\z', '') AS line_text
    FROM feed_lines JOIN layouts USING (feed)
    WHERE line_no <> 1
)
SELECT file_name, feed, line_text,
       [nullif(field, '') FOR field IN string_split(line_text, ',')] AS fields,
       CASE WHEN len(fields) <> length(layout) THEN 'field_count'
            WHEN list_bool_or([
                NOT CASE layout[n]
                    WHEN 'L' THEN regexp_full_match(field, ' *[+-]?[0-9]+ *')
                                  AND try_cast(field AS BIGINT) IS NOT NULL
                    WHEN 'I' THEN regexp_full_match(field, ' *[+-]?[0-9]+ *')
                                  AND try_cast(field AS INTEGER) IS NOT NULL
                    WHEN 'D' THEN regexp_full_match(field, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                                  AND (try_cast(field AS DATE) >= DATE '0001-01-01') IS TRUE
                END AND field IS NOT NULL
                FOR field, n IN fields
            ]) THEN 'bad_type'
            WHEN list_bool_or([layout[n] = 'T' AND length(field) > 50 FOR field, n IN fields])
                THEN 'too_long'
       END AS reason,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN feed <> 'crm_sales_details' THEN 'loaded'
            WHEN regexp_full_match(fields[4], ' *[0-9]{8} *')
                 AND try_strptime(trim(fields[4]), '%Y%m%d') >= DATE '0001-01-01' THEN 'loaded'
            ELSE 'dropped'
       END AS outcome
FROM lines
WHERE line_text <> ''

SELECT name AS column_name, value AS raw_value,
       if(value SIMILAR TO ' *0+ *', NULL, value) AS shown_value, count(*) AS row_count
FROM (UNPIVOT crm_sales_staging ON sls_order_dt, sls_ship_dt, sls_due_dt)
WHERE NOT (value SIMILAR TO ' *[0-9]{8} *' AND trim(value) BETWEEN '19000101' AND '20500101')
GROUP BY ALL

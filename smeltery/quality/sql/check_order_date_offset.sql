SELECT *, (sls_ship_dt - sls_order_dt)::INTEGER AS days_to_ship
FROM crm_sales_details
WHERE days_to_ship <> 7

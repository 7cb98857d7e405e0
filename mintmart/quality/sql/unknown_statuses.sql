SELECT status, count(*) AS n_records
FROM stg_order_created
WHERE status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'CANCELLED')
GROUP BY status

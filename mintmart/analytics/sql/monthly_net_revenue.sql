WITH labelled AS (
    SELECT date_trunc('month', staged.order_ts)::DATE AS month_start, amounts.order_total,
        CASE
            WHEN staged.order_id IS NOT NULL AND row_number() OVER (
                PARTITION BY staged.order_id
                ORDER BY staged.inserted_at DESC NULLS FIRST, staged.event_id DESC NULLS LAST
            ) > 1 THEN 'superseded'
            WHEN staged.status = 'CANCELLED' THEN 'cancelled'
            ELSE 'net'
        END AS kind
    FROM stg_order_created AS staged
    JOIN order_amounts_exact AS amounts ON staged.event_id IS NOT DISTINCT FROM amounts.event_id
)
SELECT month_start,
    coalesce(sum(order_total), 0) AS gross_revenue,
    coalesce(sum(order_total) FILTER (kind = 'superseded'), 0) AS superseded_revenue,
    coalesce(sum(order_total) FILTER (kind = 'cancelled'), 0) AS cancelled_revenue,
    coalesce(sum(order_total) FILTER (kind = 'net'), 0) AS net_revenue,
    count(*) FILTER (kind = 'net') AS net_orders
FROM labelled
GROUP BY ALL

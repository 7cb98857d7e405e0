WITH facts AS (
    SELECT sku, event_inserted_at, order_ts AS happened_at, customer_id, quantity, order_total
    FROM fct_orders
    UNION ALL BY NAME
    SELECT sku, event_inserted_at, production_date::TIMESTAMPTZ AS happened_at, quantity_produced,
        defect_rate_estimate
    FROM fct_batch_performance
),
coming_days AS (
    SELECT *, happened_at::DATE + unnest(range(1, 29))::INTEGER AS snapshot_date FROM facts
)
SELECT snapshot_date, sku,
    coalesce(sum(quantity) FILTER (happened_at >= (snapshot_date - 7)::TIMESTAMPTZ), 0)::BIGINT
        AS units_7d,
    coalesce(sum(quantity), 0)::BIGINT AS units_28d,
    coalesce(sum(order_total), 0) AS revenue_28d,
    count(DISTINCT customer_id) AS buyers_28d,
    coalesce(sum(quantity_produced), 0)::BIGINT AS produced_28d,
    avg(defect_rate_estimate) FILTER (defect_rate_estimate BETWEEN 0 AND 1) AS avg_defect_rate_28d
FROM coming_days
WHERE isodow(snapshot_date) = 1 AND sku IS NOT NULL
    AND event_inserted_at < snapshot_date::TIMESTAMPTZ
GROUP BY snapshot_date, sku

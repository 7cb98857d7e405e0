WITH known AS (
    SELECT customer_id, order_ts, order_total, sport,
        order_ts >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 90 DAY AS is_recent,
        count(*) OVER (PARTITION BY customer_id, sport) AS of_sport
    FROM fct_orders LEFT JOIN dim_card USING (sku)
    WHERE customer_id IS NOT NULL AND order_ts < '2024-07-01 00:00:00+00'
        AND event_inserted_at < '2024-07-01 00:00:00+00'
)
SELECT customer_id, (DATE '2024-07-01' - max(order_ts)::DATE)::INTEGER AS recency_days,
    count(*) AS orders_total, count(*) FILTER (is_recent) AS orders_90d,
    coalesce(sum(order_total) FILTER (is_recent), 0) AS revenue_90d,
    first(sport ORDER BY of_sport DESC, sport) FILTER (sport IS NOT NULL) AS top_sport
FROM known
GROUP BY customer_id

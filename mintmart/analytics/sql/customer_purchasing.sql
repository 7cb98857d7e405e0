SELECT customer_id, count(*) AS orders, count(DISTINCT sku) AS skus,
    count(DISTINCT order_ts::DATE) AS active_days, sum(quantity)::BIGINT AS units,
    sum(order_total) AS revenue, avg(order_total) AS avg_order_total,
    min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM fct_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id

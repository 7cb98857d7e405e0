SELECT date_trunc('hour', order_ts) AS window_start, sku, count(*) AS orders,
    sum(quantity)::BIGINT AS units, sum(order_total) AS revenue
FROM fct_orders
WHERE order_ts IS NOT NULL
GROUP BY ALL

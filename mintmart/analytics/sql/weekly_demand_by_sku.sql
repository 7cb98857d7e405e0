SELECT sku, date_trunc('week', order_ts)::DATE AS week_start, count(*) AS orders,
    count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS units,
    sum(order_total) AS revenue
FROM fct_orders
GROUP BY ALL

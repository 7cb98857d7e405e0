SELECT order_ts::DATE AS order_date, status, count(*) AS orders,
    count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS units,
    sum(order_total) AS revenue, avg(order_total) AS avg_order_total
FROM fct_orders
GROUP BY ALL

SELECT order_ts::DATE AS order_date, sku, count(*) AS orders, sum(quantity)::BIGINT AS units,
    sum(order_total) AS revenue
FROM fct_orders
GROUP BY ALL

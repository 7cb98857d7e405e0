SELECT sport, player_name, count(*) AS orders, count(DISTINCT sku) AS skus,
    count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS units,
    sum(order_total) AS revenue
FROM fct_orders LEFT JOIN dim_card USING (sku)
GROUP BY ALL

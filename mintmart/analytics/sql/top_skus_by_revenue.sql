SELECT sku, sum(order_total) AS total_revenue, sum(quantity)::BIGINT AS total_units
FROM fct_orders
GROUP BY sku
ORDER BY total_revenue DESC NULLS FIRST, sku NULLS LAST
LIMIT 10

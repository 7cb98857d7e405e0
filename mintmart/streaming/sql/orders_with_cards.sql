SELECT o.event_id, o.order_id, o.sku, o.order_total, c.sku IS NOT NULL AS has_card,
    c.sport, c.player_name, c.team_name
FROM orders_by_event AS o LEFT JOIN dim_card AS c ON c.sku = o.sku

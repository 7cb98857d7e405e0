SELECT * EXCLUDE (event_id) FROM orders_by_event

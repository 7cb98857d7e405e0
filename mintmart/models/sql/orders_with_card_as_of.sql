SELECT o.event_id, o.order_id, o.sku, o.order_ts,
    CASE
        WHEN h.version IS NULL THEN 'none'
        WHEN o.order_ts < h.valid_from THEN 'late_card'
        ELSE 'in_force'
    END AS match_kind,
    h.version, h.player_name, h.team_name, h.print_run
FROM stg_order_created AS o
LEFT JOIN dim_card_history AS h
    ON h.sku = o.sku
    AND o.order_ts >= CASE WHEN h.version = 1 THEN '-infinity'::TIMESTAMPTZ ELSE h.valid_from END
    AND o.order_ts < coalesce(h.valid_to, 'infinity'::TIMESTAMPTZ)

WITH newest AS (SELECT max(inserted_at) AS latest_event_ts FROM raw_events)
SELECT
    (SELECT count(*) FILTER (quantity < 0) FROM fct_orders) AS negative_order_qty,
    (SELECT count(*) FROM impossible_defect_rates) AS invalid_defect_rate,
    (SELECT count(*) FROM fct_orders ANTI JOIN dim_card USING (sku)) AS missing_dim_card,
    latest_event_ts,
    date_diff('hour', latest_event_ts::TIMESTAMP, TIMESTAMP '2024-07-03 06:00:00')
        AS hours_since_latest_event,
    coalesce(hours_since_latest_event > 48, false) AS freshness_violated,
    (SELECT count(*) FILTER (is_anomaly) FROM daily_event_volume) AS volume_anomaly_days
FROM newest

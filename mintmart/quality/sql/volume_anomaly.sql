SELECT event_date, event_count, rolling_avg
FROM daily_event_volume
WHERE is_anomaly AND event_date IS NOT NULL

SELECT event_type, event_id, source, payload, inserted_at, copies FROM winning_events

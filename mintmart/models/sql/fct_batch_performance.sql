SELECT * EXCLUDE (event_id) FROM batches_by_event

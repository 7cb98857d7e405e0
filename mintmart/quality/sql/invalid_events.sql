SELECT * EXCLUDE (business_key) FROM classified_events WHERE reason IS NOT NULL

SELECT * EXCLUDE (copies) FROM dedupe_latest_event

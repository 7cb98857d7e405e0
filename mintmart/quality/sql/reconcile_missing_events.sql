SELECT event_id, 'missing_in_raw' AS finding, min(inserted_at) AS first_inserted_at,
    count(*) AS copies
FROM event_journal ANTI JOIN raw_events USING (event_id)
WHERE event_id IS NOT NULL
GROUP BY event_id
UNION ALL
SELECT event_id, 'missing_in_journal', min(inserted_at), count(*)
FROM raw_events ANTI JOIN event_journal USING (event_id)
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING min(inserted_at) BETWEEN (SELECT min(inserted_at) FROM event_journal)
    AND (SELECT max(inserted_at) FROM event_journal)

SELECT date_trunc('week', inserted_at)::DATE AS week_start, count(*) AS records,
    count(DISTINCT event_id) AS distinct_ids, max(inserted_at) AS watermark
FROM event_journal
WHERE inserted_at IS NOT NULL
GROUP BY week_start

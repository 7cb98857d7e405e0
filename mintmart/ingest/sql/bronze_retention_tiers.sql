SELECT regexp_replace(object_key, '/?[^/]*$', '') AS directory, count(*) AS files,
    sum(strlen(content))::BIGINT AS bytes, max(landed_at) AS last_landed_at,
    CASE
        WHEN last_landed_at > TIMESTAMPTZ '2024-07-03 00:00:00+00' - INTERVAL 30 DAY THEN 'hot'
        WHEN last_landed_at > TIMESTAMPTZ '2024-07-03 00:00:00+00' - INTERVAL 90 DAY THEN 'warm'
        ELSE 'cold'
    END AS tier
FROM bronze_files
GROUP BY directory

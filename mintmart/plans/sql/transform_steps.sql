WITH measured AS (
    SELECT
        floor(age_seconds)::BIGINT AS age,
        status = 'error' AS stale,
        CASE status WHEN 'error' THEN 'failed' WHEN 'warn' THEN 'warned' ELSE 'passed' END AS verdict,
        (SELECT sum(row_count) FROM model_row_accounts WHERE layer = 'gold')::BIGINT AS mart_rows,
        (SELECT count(*) FROM data_test_report WHERE NOT passed) AS failing,
        (SELECT negative_order_qty + invalid_defect_rate + missing_dim_card FROM health_summary)
            AS findings
    FROM source_freshness
    WHERE as_of = '2024-07-02 06:00:00+00'
),
steps (step_no, step, blocked, verdict, found) AS (
    SELECT 1, 'freshness', false, verdict, age FROM measured
    UNION ALL
    SELECT 2, 'build', stale, 'passed', mart_rows FROM measured
    UNION ALL
    SELECT 3, 'tests', stale, if(failing > 0, 'failed', 'passed'), failing FROM measured
    UNION ALL
    SELECT 4, 'checks', stale OR failing > 0, 'passed', findings FROM measured
)
SELECT step_no, step, if(blocked, 'skipped', verdict) AS status, if(blocked, NULL, found) AS measure
FROM steps

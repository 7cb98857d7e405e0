WITH task_runs AS (
    SELECT dag_id, task_id,
        CASE
            WHEN bool_or(state = 'success') THEN 'succeeded'
            WHEN bool_or(state = 'failed') THEN 'failed'
            WHEN bool_or(state = 'upstream_failed') THEN 'blocked'
        END AS outcome,
        count(*) FILTER (state = 'up_for_retry') AS retried
    FROM task_attempts
    GROUP BY dag_id, task_id, run_id
)
SELECT dag_id, task_id, count(*) AS runs,
    count(*) FILTER (outcome = 'succeeded') AS succeeded,
    count(*) FILTER (outcome = 'succeeded' AND retried > 0) AS saved_by_retry,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'blocked') AS blocked,
    sum(retried)::BIGINT AS retries,
    failed / nullif(succeeded + failed, 0) AS failure_rate
FROM task_runs
GROUP BY dag_id, task_id

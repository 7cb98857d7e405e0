SELECT attempt_id, dag_id, task_id, run_id, execution_date, try_number, log_url,
    CASE WHEN length(exception) > 500 THEN exception[:500] || '...' ELSE nullif(exception, '') END
        AS exception_snippet
FROM task_attempts
WHERE state = 'failed'

WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, task ORDER BY called_at, call_id) AS attempt,
           (http_status = 429 AND coalesce(retry_after_s, 5) <= 60) IS TRUE AS is_retried
    FROM (SELECT DISTINCT * FROM model_calls)
), used AS (
    SELECT * FROM attempts
    QUALIFY attempt <= least(8, min(attempt) FILTER (NOT is_retried) OVER (PARTITION BY job_id, task))
)
SELECT job_id, task,
       CASE WHEN bool_or(http_status = 200 AND reply IS NOT NULL) THEN 'ok'
            WHEN bool_or(http_status = 429 AND (attempt = 8 OR NOT is_retried)) THEN 'exhausted'
            ELSE 'error' END AS status,
       max(reply) FILTER (http_status = 200) AS reply,
       CAST(count(*) AS INT) AS attempts,
       coalesce(sum(coalesce(retry_after_s, 5) + 0.5) FILTER (is_retried), 0) AS paused_s
FROM used
GROUP BY job_id, task

WITH replies AS {{batch_infer}}, numbered_calls AS (
    SELECT job_id, task, http_status,
           row_number() OVER (PARTITION BY job_id, task ORDER BY called_at, call_id) AS attempts
    FROM (SELECT DISTINCT * FROM model_calls)
), asked AS (
    SELECT job_id, task, CAST(ingested_at AS DATE) AS ingest_date, status, reply_skills, attempts
    FROM {{anti_join_unprocessed}}
    CROSS JOIN (VALUES ('skills', 1), ('role', 2)) AS tasks(task, step)
    LEFT JOIN {{read_replies}} USING (job_id, task)
    QUALIFY bool_or(status = 'exhausted') OVER (
        PARTITION BY ingest_date ORDER BY ingested_at, job_id, step
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NOT TRUE
)
SELECT job_id, task, ingest_date,
       CASE WHEN status = 'exhausted' THEN 'quota'
            WHEN status = 'ok' THEN 'unparseable'
            WHEN status IS NULL OR http_status = 429 THEN 'no_answer'
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status = 200 THEN 'null_reply'
            ELSE 'http_error' END AS cause,
       http_status, CAST(coalesce(asked.attempts, 0) AS INT) AS attempts, skills_source
FROM asked
LEFT JOIN numbered_calls USING (job_id, task, attempts)
JOIN {{enrich_until_quota_stop}} USING (job_id)
WHERE status IS DISTINCT FROM 'ok' OR (task = 'skills' AND reply_skills IS NULL)

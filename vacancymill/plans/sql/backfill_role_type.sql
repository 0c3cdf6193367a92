WITH postings AS (SELECT * FROM silver_job_postings WHERE role_type IS NULL)
SELECT job_id, coalesce(role_type, model_role) AS role_type,
       CASE role_status WHEN 'ok' THEN 'updated' WHEN 'exhausted' THEN 'deferred'
                        WHEN 'error' THEN 'failed' ELSE 'untouched' END AS outcome
FROM silver_job_postings LEFT JOIN {{model_answers}} USING (job_id)

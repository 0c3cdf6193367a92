WITH replies AS (SELECT DISTINCT * FROM model_calls WHERE task = 'skills' AND http_status = 200)
SELECT call_id, job_id, reply_skills AS skills FROM {{read_replies}}

WITH replies AS (SELECT DISTINCT * FROM model_calls WHERE task = 'role')
SELECT call_id, job_id, if(http_status = 200, reply_role, NULL) AS role_type FROM {{read_replies}}

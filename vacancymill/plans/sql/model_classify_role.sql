WITH postings AS (SELECT * FROM bronze_job_postings)
SELECT job_id, role_status AS status, model_role AS role_type FROM {{model_answers}}

WITH postings AS (SELECT * FROM bronze_job_postings)
SELECT job_id, skills_status AS status, model_skills AS skills FROM {{model_answers}}

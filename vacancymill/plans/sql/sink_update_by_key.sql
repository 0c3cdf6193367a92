WITH postings AS (
    SELECT job_id, title, description, '' AS salary_is_predicted, '' AS created
    FROM silver_job_postings
)
SELECT job_id, title, typed_work_type AS work_type FROM {{typed_fields}}

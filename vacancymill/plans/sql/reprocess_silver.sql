WITH postings AS (
    SELECT bronze.*, job_id AS id, silver.skills, skills_source, role_type
    FROM silver_job_postings AS silver JOIN bronze_job_postings AS bronze USING (job_id)
), lists AS (
    SELECT job_id, title, description, skills FROM postings
), derived AS (
    SELECT job_id, title, description, location, company, salary_min, salary_max,
           typed_flag AS salary_is_predicted, typed_created AS created, category, country,
           typed_work_type AS work_type,
           CASE WHEN skills_source = 'regex' THEN tags WHEN skills IS NOT NULL THEN cleaned END AS skills,
           skills_source, role_type
    FROM {{typed_fields}} JOIN {{keyword_tags}} USING (id) JOIN {{cleaned_lists}} USING (job_id)
), stored AS (
    SELECT * EXCLUDE (transformed_at) FROM silver_job_postings
)
SELECT *, 'changed' AS outcome FROM (FROM derived EXCEPT FROM stored)
UNION ALL SELECT *, 'same' FROM (FROM derived INTERSECT FROM stored)
UNION ALL SELECT *, 'orphan' FROM stored ANTI JOIN derived USING (job_id)

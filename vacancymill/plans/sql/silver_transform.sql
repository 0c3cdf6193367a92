WITH postings AS (SELECT *, job_id AS id FROM {{anti_join_unprocessed}})
SELECT job_id, title, description, location, company, salary_min, salary_max,
       typed_flag AS salary_is_predicted, typed_created AS created, category, country,
       typed_work_type AS work_type, skills, skills_source, role_type
FROM {{typed_fields}} JOIN {{daily_quota_runs}} USING (job_id)

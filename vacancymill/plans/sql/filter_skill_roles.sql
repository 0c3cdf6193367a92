SELECT job_id, country, role_type, skills
FROM silver_job_postings
WHERE role_type IN (SELECT role_type FROM role_types WHERE is_tech)

SELECT job_id, skills_source IS NULL AS awaits_skills, role_type IS NULL AS awaits_role
FROM silver_job_postings
WHERE awaits_skills OR awaits_role

SELECT job_id, if(old.skills IS NULL, NULL, new.skills) AS skills, skills_source,
       old.skills IS NOT NULL AND old.skills IS DISTINCT FROM new.skills AS changed
FROM silver_job_postings AS old JOIN {{clean_skills}} AS new USING (job_id)

WITH postings AS (SELECT * FROM silver_job_postings WHERE skills_source IS NULL)
SELECT job_id, coalesce(model_skills, skills) AS skills,
       if(skills_status = 'ok', 'llm', skills_source) AS skills_source,
       CASE WHEN skills_status IS NULL THEN 'untouched' WHEN skills_status = 'ok' THEN 'updated'
            WHEN skills_status = 'exhausted' THEN 'deferred' ELSE 'failed' END AS outcome
FROM silver_job_postings LEFT JOIN {{model_answers}} USING (job_id)

-- The skills and role of each row of "postings", with the keyword fallback.
SELECT job_id,
       if(is_exhausted, tags, coalesce(model_skills, tags)) AS skills,
       if(is_exhausted OR model_skills IS NULL, 'regex', 'llm') AS skills_source,
       if(is_exhausted, NULL, model_role) AS role_type
FROM {{model_answers}} JOIN {{keyword_tags}} ON id = job_id

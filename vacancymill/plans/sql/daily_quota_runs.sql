-- The rows of "postings", enriched day by day until each day's first exhausted posting.
WITH runs AS (
    SELECT *, CAST(ingested_at AS DATE) AS run_date,
           CASE WHEN bool_or(is_exhausted) OVER earlier THEN 'skipped'
                WHEN is_exhausted THEN 'stopped' ELSE 'asked' END AS state
    FROM postings JOIN {{model_answers}} USING (job_id) JOIN {{keyword_tags}} USING (id)
    WINDOW earlier AS (PARTITION BY CAST(ingested_at AS DATE) ORDER BY ingested_at, job_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT job_id, run_date, state,
       if(state = 'asked', coalesce(model_skills, tags), tags) AS skills,
       if(state = 'asked' AND model_skills IS NOT NULL, 'llm', 'regex') AS skills_source,
       if(state = 'asked', model_role, NULL) AS role_type
FROM runs

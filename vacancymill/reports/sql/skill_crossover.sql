WITH held AS {{held_skills}}, core AS (
    SELECT skill FROM held JOIN silver_job_postings USING (job_id)
    WHERE role_type = 'data_engineering'
    GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 15
)
SELECT month, country, category, count(DISTINCT job_id) AS postings,
       count(DISTINCT job_id) FILTER (skill IS NOT NULL) AS core_postings,
       count(DISTINCT skill) AS core_skills, core_postings / postings * 100 AS core_pct
FROM {{dated_postings}} LEFT JOIN (SELECT * FROM held JOIN core USING (skill)) USING (job_id)
WHERE role_type != 'data_engineering'
GROUP BY month, country, category

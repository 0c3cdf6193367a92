WITH lists AS (SELECT * FROM {{dated_postings}} WHERE skills_source = 'llm')
SELECT skill, count(*) AS postings, min(day) AS first_seen, max(day) AS last_seen,
       count(DISTINCT company) AS employers,
       count(*) FILTER (day > (SELECT max(day) - 28 FROM lists)) AS recent_postings
FROM lists JOIN (SELECT DISTINCT job_id, lower(name) AS skill FROM {{listed_names}}) USING (job_id)
WHERE skill NOT IN (SELECT lower(term) FROM skill_terms)
GROUP BY skill

WITH lists AS (
    SELECT * FROM silver_job_postings WHERE skills_source = 'llm'
), postings AS (
    SELECT *, job_id AS id FROM lists
), by_tagger AS (
    SELECT id AS job_id, unnest(tags) AS term, true AS tagger FROM {{keyword_tags}}
), by_model AS (
    SELECT DISTINCT job_id, term, true AS model
    FROM {{listed_names}} JOIN skill_terms ON lower(name) = lower(term)
)
SELECT term, count(*) FILTER (tagger AND model) AS both_found,
       count(*) FILTER (tagger AND model IS NULL) AS tagger_only,
       count(*) FILTER (model AND tagger IS NULL) AS model_only,
       both_found / nullif(count(job_id), 0) AS agreement
FROM skill_terms
LEFT JOIN (SELECT * FROM by_tagger FULL JOIN by_model USING (job_id, term)) USING (term)
GROUP BY term

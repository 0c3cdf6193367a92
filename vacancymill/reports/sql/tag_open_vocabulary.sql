WITH lists AS (
    SELECT * FROM silver_job_postings WHERE skills_source = 'llm'
), vocabulary AS (
    SELECT DISTINCT lower(trimmed) AS skill,
           '(^|[^a-z0-9])' || regexp_escape(lower(trimmed)) || '($|[^a-z0-9])' AS pattern
    FROM {{listed_names}}
    WHERE regexp_matches(text, pattern)
), texts AS (
    SELECT job_id, lower(concat(title, ' ', description)) AS text FROM bronze_job_postings
), occurrences AS MATERIALIZED (
    SELECT * FROM texts JOIN vocabulary ON contains(text, skill)
), found AS (
    SELECT job_id, list(skill ORDER BY skill) AS names
    FROM occurrences WHERE regexp_matches(text, pattern) GROUP BY job_id
)
SELECT job_id, coalesce(names, []) AS skills FROM texts LEFT JOIN found USING (job_id)

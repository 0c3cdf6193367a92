-- Each silver posting's distinct non-null skills.
SELECT DISTINCT job_id, skill
FROM (SELECT job_id, unnest(skills) AS skill FROM silver_job_postings)
WHERE skill IS NOT NULL

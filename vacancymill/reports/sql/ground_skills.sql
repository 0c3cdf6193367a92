WITH lists AS (SELECT * FROM silver_job_postings)
SELECT skills_source, lower(name) AS skill, count(*) AS mentions,
       count(*) FILTER (NOT grounded) AS ungrounded,
       count(*) FILTER (NOT grounded) / count(*) * 100 AS ungrounded_pct
FROM lists JOIN {{listed_names}} USING (job_id)
GROUP BY ALL

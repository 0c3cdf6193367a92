SELECT skill, country, category, count(*) AS skill_posting_count
FROM (SELECT *, unnest(skills) AS skill FROM silver_job_postings)
WHERE skill IS NOT NULL
GROUP BY ALL

SELECT country, skill, count(*) AS skill_posting_count, total_postings,
       count(*) / total_postings * 100 AS pct_of_postings
FROM (SELECT country, unnest(skills) AS skill FROM silver_job_postings)
JOIN (SELECT country, count(*) AS total_postings FROM silver_job_postings GROUP BY ALL) USING (country)
WHERE skill IS NOT NULL
GROUP BY country, skill, total_postings

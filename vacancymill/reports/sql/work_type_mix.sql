SELECT month, country, category, work_type, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY month, country, category) * 100 AS pct_of_postings,
       avg((salary_min + salary_max) / 2) AS avg_midpoint
FROM (SELECT *, CAST(date_trunc('month', created) AS DATE) AS month FROM silver_job_postings)
GROUP BY month, country, category, work_type

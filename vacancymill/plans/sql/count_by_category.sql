SELECT country, category, count(*) AS total_postings FROM silver_job_postings GROUP BY ALL

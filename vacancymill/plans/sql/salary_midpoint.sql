SELECT job_id, (salary_min + salary_max) / 2 AS midpoint FROM silver_job_postings

SELECT job_id, salary_min, salary_max, salary_is_predicted
FROM silver_job_postings
WHERE salary_min + salary_max IS NOT NULL

SELECT * FROM bronze_job_postings WHERE job_id NOT IN (SELECT job_id FROM silver_job_postings)

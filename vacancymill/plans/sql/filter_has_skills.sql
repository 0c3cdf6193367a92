SELECT job_id, skills FROM silver_job_postings WHERE len(skills) > 0

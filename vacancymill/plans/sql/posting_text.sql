SELECT job_id, concat(title, ' ', description) AS text FROM bronze_job_postings

-- Silver rows with the day and the month in which they reached bronze.
SELECT silver.*, CAST(ingested_at AS DATE) AS day,
       CAST(date_trunc('month', ingested_at) AS DATE) AS month
FROM silver_job_postings AS silver JOIN bronze_job_postings USING (job_id)

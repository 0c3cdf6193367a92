SELECT CAST(max(ingested_at) AS DATE) FROM bronze_job_postings

SELECT * FROM bronze_job_postings WHERE CAST(ingested_at AS DATE) = {{last_ingest_day}}

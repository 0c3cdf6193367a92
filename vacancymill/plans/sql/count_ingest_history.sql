SELECT CAST(ingested_at AS DATE) AS ingest_date, category, country, count(*) AS new_postings
FROM bronze_job_postings
GROUP BY ALL

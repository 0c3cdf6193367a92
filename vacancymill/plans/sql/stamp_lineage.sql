SELECT *, {{last_ingest_day}} AS snapshot_date,
       (SELECT max(ingested_at) FROM bronze_job_postings) AS aggregated_at
FROM {{count_by_category}}

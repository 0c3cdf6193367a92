SELECT * EXCLUDE (fetch_id, position)
FROM {{flatten_postings}}
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingested_at, fetch_id, position) = 1

SELECT * EXCLUDE (arrival_seq)
FROM {{deliveries}}
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingested_at, arrival_seq) = 1

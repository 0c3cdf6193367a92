WITH postings AS (SELECT * FROM bronze_job_postings)
SELECT job_id, created AS raw, typed_created AS parsed FROM {{typed_fields}}

WITH postings AS (SELECT *, job_id AS id FROM bronze_job_postings)
SELECT * FROM {{enriched_postings}}

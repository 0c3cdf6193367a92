WITH lists AS (SELECT * FROM silver_job_postings)
SELECT job_id, cleaned AS skills FROM {{cleaned_lists}}

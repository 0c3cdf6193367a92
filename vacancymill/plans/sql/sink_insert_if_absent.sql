SELECT * FROM bronze_job_postings
UNION ALL
SELECT * FROM {{insert_if_absent}}

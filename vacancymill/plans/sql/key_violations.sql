SELECT *
FROM (
    SELECT job_id, count(*) AS row_count, job_id IS NULL AS null_key,
           job_id IS NOT NULL AND count(*) > 1 AS repeated_key,
           (job_id IN (SELECT job_id FROM bronze_job_postings)) IS TRUE AS already_stored
    FROM posting_arrivals
    GROUP BY job_id
)
WHERE null_key OR repeated_key OR already_stored

SELECT DISTINCT call_id, job_id, task, country,
       (epoch_us(called_at) - epoch_us(ingested_at)) // 1000000 AS delay_s
FROM model_calls JOIN bronze_job_postings USING (job_id)
WHERE http_status = 200 AND reply IS NOT NULL
  AND called_at BETWEEN ingested_at AND ingested_at + INTERVAL 24 HOUR

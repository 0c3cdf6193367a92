SELECT * FROM {{first_feed_deliveries}} ANTI JOIN bronze_job_postings USING (job_id)

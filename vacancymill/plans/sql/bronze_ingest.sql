SELECT * FROM {{first_page_deliveries}} ANTI JOIN bronze_job_postings USING (job_id)

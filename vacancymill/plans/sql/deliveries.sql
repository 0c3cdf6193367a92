-- The distinct rows of the flat feed that have an id.
SELECT DISTINCT * FROM posting_arrivals WHERE job_id IS NOT NULL

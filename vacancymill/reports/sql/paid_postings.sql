-- The silver postings that have both salary bounds, with their midpoint.
SELECT *, (salary_min + salary_max) / 2 AS midpoint
FROM silver_job_postings
WHERE midpoint IS NOT NULL

SELECT * EXCLUDE (aggregated_at)
FROM salary_history
WHERE snapshot_date IS DISTINCT FROM {{last_ingest_day}}
UNION ALL
SELECT * FROM {{gold_salary_trend}}

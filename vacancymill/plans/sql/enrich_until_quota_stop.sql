WITH postings AS (SELECT *, job_id AS id FROM {{anti_join_unprocessed}})
SELECT * FROM {{daily_quota_runs}}

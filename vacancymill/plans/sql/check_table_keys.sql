WITH keys AS (
    SELECT 'bronze_job_postings' AS table_name, [job_id] AS parts FROM bronze_job_postings
    UNION ALL SELECT 'silver_job_postings', [job_id] FROM silver_job_postings
    UNION ALL SELECT 'demand_history', [snapshot_date::VARCHAR, category, country] FROM demand_history
    UNION ALL SELECT 'salary_history', [snapshot_date::VARCHAR, category, country] FROM salary_history
    UNION ALL SELECT 'skill_history', [snapshot_date::VARCHAR, skill, country, category]
    FROM skill_history
    UNION ALL SELECT 'role_skill_history', [snapshot_date::VARCHAR, skill, country, role_type]
    FROM role_skill_history
), counted AS (
    SELECT table_name, list_count(parts) < len(parts) AS has_null, count(*) AS copies
    FROM keys GROUP BY table_name, parts
), names AS (
    SELECT unnest(['bronze_job_postings', 'silver_job_postings', 'demand_history', 'salary_history',
                   'skill_history', 'role_skill_history']) AS table_name
)
SELECT table_name, count(*) FILTER (has_null) AS null_keys,
       count(*) FILTER (copies > 1 AND NOT has_null) AS repeated_keys
FROM names LEFT JOIN counted USING (table_name)
GROUP BY table_name

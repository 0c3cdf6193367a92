WITH stored AS (
    SELECT 'demand_history' AS table_name, snapshot_date, total_postings AS postings
    FROM demand_history
    UNION ALL SELECT 'salary_history', snapshot_date, total_salary_postings FROM salary_history
    UNION ALL SELECT 'skill_history', snapshot_date, skill_posting_count FROM skill_history
    UNION ALL SELECT 'role_skill_history', snapshot_date, skill_posting_count FROM role_skill_history
), refreshed AS (
    SELECT * FROM stored WHERE snapshot_date IS DISTINCT FROM {{last_ingest_day}}
    UNION ALL SELECT 'demand_history', snapshot_date, total_postings FROM {{gold_role_demand}}
    UNION ALL SELECT 'salary_history', snapshot_date, total_salary_postings FROM {{gold_salary_trend}}
    UNION ALL SELECT 'skill_history', snapshot_date, skill_posting_count FROM {{gold_skill_frequency}}
    UNION ALL SELECT 'role_skill_history', snapshot_date, skill_posting_count
    FROM {{gold_role_type_skill_frequency}}
)
SELECT table_name, snapshot_date, count(*) AS row_count, CAST(sum(postings) AS BIGINT) AS posting_sum
FROM refreshed
GROUP BY ALL

SELECT country, role_type, skill,
       CAST(row_number() OVER (PARTITION BY country, role_type
                               ORDER BY pct_of_postings DESC, skill) AS INT) AS skill_rank,
       snapshot_date, skill_posting_count, total_postings, pct_of_postings
FROM (
    SELECT * FROM role_skill_history
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY country, role_type)
)
QUALIFY skill_rank <= 15

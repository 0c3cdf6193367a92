SELECT country, category, skill,
       CAST(row_number() OVER (PARTITION BY country, category
                               ORDER BY pct_of_postings DESC, skill) AS INT) AS skill_rank,
       snapshot_date, skill_posting_count, total_postings, pct_of_postings
FROM {{latest_snapshot}}
QUALIFY skill_rank <= 15

SELECT 'role' AS lens, country, role_type AS segment, snapshot_date,
       max(total_postings) AS sample_size, max(pct_of_postings) AS best_pct,
       max(total_postings) < 10 AS small_sample, max(pct_of_postings) < 5 AS low_share
FROM {{top_skills_by_role}}
GROUP BY country, role_type, snapshot_date
UNION ALL
SELECT 'category', country, category, snapshot_date, max(total_postings), max(pct_of_postings),
       NULL, NULL
FROM {{top_skills_by_category}}
GROUP BY country, category, snapshot_date

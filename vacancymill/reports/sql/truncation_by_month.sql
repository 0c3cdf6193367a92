SELECT CAST(date_trunc('month', created) AS DATE) AS month, country, category,
       count(*) AS postings, count(*) FILTER (is_cut) AS truncated_postings,
       count(*) FILTER (is_cut) / count(*) * 100 AS truncated_pct,
       avg(skill_count) FILTER (is_cut) AS avg_skills_truncated,
       avg(skill_count) FILTER (NOT is_cut) AS avg_skills_other
FROM (
    SELECT *, coalesce(right(description, 1) = '…', false) AS is_cut,
           coalesce(list_unique(skills), 0) AS skill_count
    FROM silver_job_postings
)
GROUP BY ALL

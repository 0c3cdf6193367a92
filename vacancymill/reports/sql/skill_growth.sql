WITH dated AS (
    SELECT * FROM {{dated_postings}} WHERE category IS NOT NULL
), totals AS (
    SELECT month, country, category, count(*) AS total_postings FROM dated GROUP BY ALL
), counts AS (
    SELECT month, country, category, skill, count(*) AS posting_count
    FROM dated JOIN {{held_skills}} USING (job_id)
    GROUP BY ALL
), totals_before AS (
    SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, country, category,
           total_postings AS total_before
    FROM totals
), counts_before AS (
    SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, country, category, skill,
           posting_count AS count_before
    FROM counts
)
SELECT month, country, category, skill, posting_count, total_postings,
       posting_count / total_postings * 100 AS pct_of_postings,
       coalesce(count_before, 0) / total_before * 100 AS previous_pct,
       pct_of_postings / nullif(previous_pct, 0) AS growth_ratio
FROM counts JOIN totals USING (month, country, category)
LEFT JOIN totals_before USING (month, country, category)
LEFT JOIN counts_before USING (month, country, category, skill)

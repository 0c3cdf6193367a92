SELECT CAST(transformed_at AS DATE) AS run_date, country, count(*) AS postings,
       count(*) FILTER (skills_source = 'llm') AS llm_rows,
       count(*) FILTER (skills_source = 'regex') AS regex_rows,
       count(*) - count(skills_source) AS untracked_rows,
       count(*) - count(skills) AS null_lists,
       count(*) FILTER (len(skills) = 0) AS empty_lists,
       count(*) - count(role_type) AS role_pending,
       count(*) FILTER (role_type = 'other') AS role_other
FROM silver_job_postings
GROUP BY ALL

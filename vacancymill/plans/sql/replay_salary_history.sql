SELECT ingest_date AS snapshot_date, category, country, count(*) AS total_salary_postings,
       count(*) FILTER (salary_is_predicted) AS posting_count_predicted,
       avg((salary_min + salary_max) / 2) AS avg_midpoint,
       avg(salary_min) AS avg_salary_min, avg(salary_max) AS avg_salary_max
FROM (SELECT DISTINCT ingest_date FROM {{count_ingest_history}})
JOIN {{dated_postings}} ON day <= ingest_date
WHERE category IS NOT NULL AND salary_min IS NOT NULL AND salary_max IS NOT NULL
GROUP BY ALL

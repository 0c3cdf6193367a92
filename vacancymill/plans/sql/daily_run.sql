WITH bronze AS (
    SELECT * FROM bronze_job_postings UNION ALL SELECT * FROM {{bronze_ingest}}
), postings AS (
    SELECT *, job_id AS id FROM bronze ANTI JOIN silver_job_postings USING (job_id)
), silver AS (
    SELECT category, country, salary_min, salary_max, skills FROM silver_job_postings
    UNION ALL
    SELECT category, country, salary_min, salary_max, skills
    FROM postings JOIN {{daily_quota_runs}} USING (job_id)
), run AS (
    SELECT CAST(max(fetched_at) AS DATE) AS day FROM search_pages
), totals AS (
    SELECT category, country, count(*) AS total_postings,
           avg((salary_min + salary_max) / 2) AS avg_midpoint
    FROM silver WHERE category IS NOT NULL GROUP BY ALL
), arrived AS (
    SELECT category, country, count(*) AS arrivals
    FROM bronze WHERE CAST(ingested_at AS DATE) = (SELECT day FROM run) GROUP BY ALL
), listed AS (
    SELECT category, country, count(DISTINCT skill) AS names, count(skill) AS mentions
    FROM (SELECT category, country, unnest(skills) AS skill FROM silver) GROUP BY ALL
)
SELECT (SELECT day FROM run) AS snapshot_date, category, country, total_postings,
       coalesce(arrivals, 0) AS new_postings_today, avg_midpoint,
       coalesce(names, 0) AS skill_rows, coalesce(mentions, 0) AS skill_mentions
FROM totals LEFT JOIN arrived USING (category, country) LEFT JOIN listed USING (category, country)

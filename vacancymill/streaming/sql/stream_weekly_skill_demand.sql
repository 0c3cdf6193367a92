WITH postings AS (
    SELECT *, job_id AS id, CAST(date_trunc('week', ingested_at) AS DATE) AS week_start,
           count(*) OVER (PARTITION BY week_start, country) AS total_postings
    FROM bronze_job_postings
)
SELECT week_start, country, skill, count(*) AS skill_posting_count, total_postings,
       count(*) / total_postings * 100 AS pct_of_postings
FROM (SELECT *, unnest(tags) AS skill FROM postings JOIN {{keyword_tags}} USING (id))
GROUP BY week_start, country, skill, total_postings

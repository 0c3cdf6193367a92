WITH taken AS (
    SELECT snapshot_date, country, category, cleaned.skills,
           count(*) OVER (PARTITION BY snapshot_date, country, category) AS total_postings
    FROM (SELECT DISTINCT snapshot_date, country, category FROM skill_history)
    JOIN {{dated_postings}} USING (country, category)
    JOIN {{clean_skills}} AS cleaned USING (job_id)
    WHERE day <= snapshot_date
)
SELECT snapshot_date, skill, country, category, count(*) AS skill_posting_count, total_postings,
       count(*) / total_postings * 100 AS pct_of_postings
FROM (SELECT *, unnest(skills) AS skill FROM taken)
GROUP BY snapshot_date, skill, country, category, total_postings

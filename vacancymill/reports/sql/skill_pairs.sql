WITH held AS (
    SELECT job_id, country, skill, count(*) OVER (PARTITION BY country, skill) AS postings
    FROM {{held_skills}} JOIN silver_job_postings USING (job_id)
), totals AS (
    SELECT country, count(*) AS total FROM silver_job_postings GROUP BY country
)
SELECT country, a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_postings,
       a.postings AS postings_a, b.postings AS postings_b,
       count(*) * total / (a.postings * b.postings) AS lift
FROM held AS a JOIN held AS b USING (job_id, country) JOIN totals USING (country)
WHERE a.skill < b.skill
GROUP BY country, a.skill, b.skill, a.postings, b.postings, total

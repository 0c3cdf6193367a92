WITH paid AS (
    SELECT * FROM {{paid_postings}} WHERE role_type IS NOT NULL
), roles AS (
    SELECT country, role_type, avg(midpoint) AS role_avg_midpoint FROM paid GROUP BY ALL
)
SELECT country, role_type, skill, count(*) AS postings, avg(midpoint) AS avg_midpoint,
       role_avg_midpoint, avg(midpoint) / nullif(role_avg_midpoint, 0) AS pay_ratio,
       count(*) < 10 AS small_sample
FROM paid JOIN {{held_skills}} USING (job_id) JOIN roles USING (country, role_type)
GROUP BY country, role_type, skill, role_avg_midpoint

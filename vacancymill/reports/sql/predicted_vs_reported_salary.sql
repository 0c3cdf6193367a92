SELECT country, category, count(*) FILTER (salary_is_predicted) AS predicted,
       count(*) FILTER (NOT salary_is_predicted) AS reported,
       count(*) - count(salary_is_predicted) AS unflagged,
       predicted / count(*) * 100 AS predicted_pct,
       avg(midpoint) FILTER (salary_is_predicted) AS predicted_midpoint,
       avg(midpoint) FILTER (NOT salary_is_predicted) AS reported_midpoint,
       predicted_midpoint / nullif(reported_midpoint, 0) AS midpoint_ratio
FROM {{paid_postings}}
GROUP BY country, category

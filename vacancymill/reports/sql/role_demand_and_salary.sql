SELECT country, role_type, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY country) * 100 AS pct_of_country,
       count(midpoint) AS salary_postings, avg(midpoint) AS avg_midpoint,
       quantile_cont(midpoint, 0.25) AS p25, quantile_cont(midpoint, 0.5) AS p50,
       quantile_cont(midpoint, 0.75) AS p75
FROM (SELECT *, (salary_min + salary_max) / 2 AS midpoint FROM silver_job_postings)
GROUP BY country, role_type

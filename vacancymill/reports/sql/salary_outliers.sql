SELECT job_id,
       CASE WHEN least(salary_min, salary_max) <= 0 THEN 'not_positive'
            WHEN salary_min > salary_max THEN 'inverted'
            WHEN midpoint * 4 < segment_median THEN 'too_low'
            WHEN midpoint > segment_median * 4 THEN 'too_high' END AS reason,
       midpoint, segment_median
FROM (
    SELECT *, median(midpoint) OVER (PARTITION BY country, category) AS segment_median
    FROM {{paid_postings}}
)
WHERE reason IS NOT NULL

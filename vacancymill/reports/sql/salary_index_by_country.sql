WITH months AS (
    SELECT category, country, month, count(*) AS postings,
           avg((salary_min + salary_max) / 2) AS avg_midpoint
    FROM {{dated_postings}}
    WHERE category IS NOT NULL AND salary_min + salary_max IS NOT NULL
    GROUP BY ALL
), bases AS (
    SELECT category, min(month) AS base_month
    FROM (
        SELECT * FROM months
        QUALIFY count(*) OVER (PARTITION BY category, month)
                = count(DISTINCT country) OVER (PARTITION BY category)
    )
    GROUP BY category
)
SELECT category, country, month, postings, avg_midpoint, base_month,
       avg_midpoint / nullif(base, 0) * 100 AS salary_index
FROM months LEFT JOIN bases USING (category)
LEFT JOIN (SELECT category, country, month AS base_month, avg_midpoint AS base FROM months)
    USING (category, country, base_month)

SELECT if(b.job_id IS NULL, s.country, b.country) AS country,
       if(b.job_id IS NULL, s.category, b.category) AS category,
       CASE WHEN s.job_id IS NULL THEN 'pending'
            WHEN b.job_id IS NULL THEN 'orphan'
            WHEN (b.title, b.description, b.location, b.company, b.salary_min, b.salary_max,
                  b.category, b.country) IS DISTINCT FROM
                 (s.title, s.description, s.location, s.company, s.salary_min, s.salary_max,
                  s.category, s.country) THEN 'differs'
            ELSE 'matches' END AS state,
       count(*) AS postings, min(ingested_at) AS oldest_ingested_at
FROM bronze_job_postings AS b FULL JOIN silver_job_postings AS s ON b.job_id = s.job_id
GROUP BY ALL

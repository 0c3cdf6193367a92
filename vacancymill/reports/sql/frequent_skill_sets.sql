WITH RECURSIVE held AS {{held_skills}}, total AS (
    SELECT count(*) AS n FROM silver_job_postings
), sets AS (
    SELECT job_id, [skill] AS skills FROM held
    UNION ALL
    SELECT job_id, list_append(skills, skill)
    FROM sets JOIN held USING (job_id)
    WHERE skill > skills[-1]
    QUALIFY count(*) OVER (PARTITION BY skills, skill) >= (SELECT greatest(3, n / 200) FROM total)
)
SELECT skills, CAST(len(skills) AS INT) AS set_size, count(*) AS postings,
       count(*) / (SELECT n FROM total) * 100 AS pct_of_postings
FROM sets
WHERE len(skills) > 1
GROUP BY skills

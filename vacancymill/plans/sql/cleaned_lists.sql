-- Each row of "lists" with its cleaned list, which is never null.
WITH kept AS (
    SELECT * FROM {{listed_names}}
    WHERE grounded
    QUALIFY row_number() OVER (PARTITION BY job_id, lower(name) ORDER BY place) = 1
)
SELECT job_id, coalesce(names, []) AS cleaned
FROM lists
LEFT JOIN (SELECT job_id, list(name ORDER BY place) AS names FROM kept GROUP BY ALL) USING (job_id)

WITH outcomes AS (
    SELECT 'skills' AS task, outcome FROM {{backfill_skills}}
    UNION ALL
    SELECT 'role', outcome FROM {{backfill_role_type}}
)
SELECT task, count(*) FILTER (outcome != 'untouched') AS selected,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'deferred') AS deferred
FROM (SELECT unnest(['skills', 'role']) AS task) LEFT JOIN outcomes USING (task)
GROUP BY task

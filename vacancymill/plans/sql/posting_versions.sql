WITH marked AS (
    SELECT *, lag((title, description, salary_min, salary_max)) OVER in_time
              IS DISTINCT FROM (title, description, salary_min, salary_max) AS is_edit
    FROM {{deliveries}}
    WINDOW in_time AS (PARTITION BY job_id ORDER BY ingested_at, arrival_seq)
), numbered AS (
    SELECT *, count(*) FILTER (is_edit)
              OVER (PARTITION BY job_id ORDER BY ingested_at, arrival_seq) AS version_no
    FROM marked
)
SELECT job_id, version_no, title, salary_min, salary_max, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY job_id ORDER BY version_no) AS valid_to,
       count(*) AS deliveries
FROM numbered
GROUP BY job_id, version_no, title, salary_min, salary_max

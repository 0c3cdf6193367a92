WITH marked AS (
    SELECT *, ingested_at > lag(ingested_at) OVER (PARTITION BY job_id ORDER BY ingested_at)
                            + INTERVAL 72 HOUR AS is_return
    FROM {{deliveries}}
), numbered AS (
    SELECT *, count(*) FILTER (is_return) OVER (PARTITION BY job_id ORDER BY ingested_at) AS spell_no
    FROM marked
)
SELECT job_id, min(ingested_at) AS spell_start, max(ingested_at) AS spell_end, count(*) AS deliveries
FROM numbered
GROUP BY job_id, spell_no

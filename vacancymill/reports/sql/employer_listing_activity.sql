WITH listings AS (
    SELECT first(company ORDER BY ingested_at, arrival_seq) AS company, count(*) AS deliveries,
           min(ingested_at)::DATE AS opened, max(ingested_at)::DATE AS closed
    FROM {{deliveries}}
    GROUP BY job_id
), totals AS (
    SELECT company, count(*) AS postings, CAST(sum(deliveries) AS BIGINT) AS deliveries,
           avg(closed - opened + 1) AS avg_days_open
    FROM listings GROUP BY company
), peaks AS (
    SELECT company, count(*) AS peak_open, day::DATE AS peak_date
    FROM (SELECT company, unnest(generate_series(opened, closed, INTERVAL 1 DAY)) AS day FROM listings)
    GROUP BY company, day
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, day) = 1
)
SELECT totals.*, peak_open, peak_date
FROM totals JOIN peaks ON totals.company IS NOT DISTINCT FROM peaks.company

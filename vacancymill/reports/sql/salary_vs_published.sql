SELECT job_id, (salary_min + salary_max) / 2 AS midpoint, snapshot_date,
       avg_midpoint AS market_midpoint, midpoint / nullif(avg_midpoint, 0) AS pay_ratio
FROM bronze_job_postings AS posting
LEFT JOIN salary_history AS market
    ON market.country = posting.country AND market.category = posting.category
    AND snapshot_date < CAST(ingested_at AS DATE)
WHERE midpoint IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY snapshot_date DESC) = 1

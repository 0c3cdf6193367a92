WITH totals AS (
    SELECT ingest_date, category, country, count(*) AS total_postings
    FROM (SELECT DISTINCT ingest_date FROM {{count_ingest_history}})
    JOIN {{dated_postings}} ON day <= ingest_date
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT ingest_date AS snapshot_date, category, country, total_postings,
       coalesce(new_postings, 0) AS new_postings_today
FROM totals LEFT JOIN {{count_ingest_history}} USING (ingest_date, category, country)

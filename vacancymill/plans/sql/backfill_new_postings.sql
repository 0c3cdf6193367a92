SELECT snapshot_date, category, country, total_postings, aggregated_at,
       coalesce(new_postings, new_postings_today) AS new_postings_today
FROM demand_history
LEFT JOIN (SELECT *, ingest_date AS snapshot_date FROM {{count_ingest_history}})
    USING (snapshot_date, category, country)

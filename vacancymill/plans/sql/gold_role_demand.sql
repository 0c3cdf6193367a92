SELECT {{last_ingest_day}} AS snapshot_date, category, country, total_postings, new_postings_today
FROM {{join_new_postings}}

SELECT {{last_ingest_day}} AS snapshot_date, * FROM {{salary_stats}}

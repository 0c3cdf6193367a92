SELECT {{last_ingest_day}} AS snapshot_date, skill, country, role_type, skill_posting_count,
       total_postings, skill_posting_count / total_postings * 100 AS pct_of_postings
FROM {{join_denominator}}

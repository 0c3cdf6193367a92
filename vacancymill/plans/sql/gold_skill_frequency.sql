SELECT {{last_ingest_day}} AS snapshot_date, skill, country, category, skill_posting_count,
       total_postings, skill_posting_count / total_postings * 100 AS pct_of_postings
FROM {{count_skills_by_category}} JOIN {{count_by_category}} USING (country, category)

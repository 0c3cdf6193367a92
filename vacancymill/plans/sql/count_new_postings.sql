SELECT country, category, count(*) AS new_postings_today FROM {{filter_ingest_day}} GROUP BY ALL

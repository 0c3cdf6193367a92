SELECT country, category, snapshot_date, new_postings_today FROM demand_history ORDER BY ALL

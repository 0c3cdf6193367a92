SELECT country, category, snapshot_date, avg_midpoint FROM salary_history ORDER BY ALL

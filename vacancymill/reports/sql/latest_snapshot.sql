SELECT * FROM skill_history
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY country, category)

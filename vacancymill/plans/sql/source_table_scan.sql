SELECT * EXCLUDE (aggregated_at) FROM skill_history

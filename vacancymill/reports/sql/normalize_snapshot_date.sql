SELECT snapshot_date, strftime(snapshot_date, '%Y-%m-%d') AS date_label,
       strftime(max(aggregated_at), '%Y-%m-%d') AS aggregated_on
FROM skill_history
GROUP BY snapshot_date

SELECT country, category, snapshot_date, strftime(snapshot_date, '%Y-%m-%d') AS date_label,
       CAST(row_number() OVER (PARTITION BY country, category ORDER BY snapshot_date) AS INT)
           AS point_no,
       new_postings_today, avg_midpoint
FROM demand_history FULL JOIN salary_history USING (country, category, snapshot_date)

SELECT country, category, total_postings, coalesce(new_postings_today, 0) AS new_postings_today
FROM {{count_by_category}} LEFT JOIN {{count_new_postings}} USING (country, category)
WHERE category IS NOT NULL

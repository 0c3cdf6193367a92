SELECT * FROM {{salary_stats}}

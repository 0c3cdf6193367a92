SELECT country, role_type, skill, skill_posting_count, total_postings
FROM {{count_skills_by_role}} JOIN {{count_by_role}} USING (country, role_type)

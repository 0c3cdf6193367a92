SELECT country, role_type, count(*) AS total_postings FROM {{filter_skill_roles}} GROUP BY ALL

SELECT skill, country, role_type, count(*) AS skill_posting_count
FROM (SELECT *, unnest(skills) AS skill FROM {{filter_skill_roles}})
WHERE skill IS NOT NULL
GROUP BY ALL

SELECT 'country' AS dimension, country AS option_value FROM demand_history
UNION SELECT 'category', category FROM demand_history
UNION SELECT 'role_type', role_type FROM role_skill_history

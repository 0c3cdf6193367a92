SELECT * FROM role_skill_history WHERE role_type = 'data_engineering'

-- What the recorded model says about each row of "postings".
WITH replies AS {{batch_infer}}, answers AS {{read_replies}}, lists AS (
    SELECT postings.job_id, title, description, on_skills.reply_skills AS skills,
           CASE WHEN on_skills.status = 'ok' AND on_skills.reply_skills IS NULL THEN 'unparseable'
                ELSE coalesce(on_skills.status, 'error') END AS skills_status,
           coalesce(on_role.status, 'error') AS role_status,
           on_role.reply_role AS model_role
    FROM postings
    LEFT JOIN answers AS on_skills ON on_skills.job_id = postings.job_id AND on_skills.task = 'skills'
    LEFT JOIN answers AS on_role ON on_role.job_id = postings.job_id AND on_role.task = 'role'
)
SELECT job_id, skills_status, if(skills_status = 'ok', cleaned, NULL) AS model_skills,
       role_status, model_role, 'exhausted' IN (skills_status, role_status) AS is_exhausted
FROM lists JOIN {{cleaned_lists}} USING (job_id)

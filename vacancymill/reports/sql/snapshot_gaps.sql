WITH published AS (
    SELECT 'demand_history' AS table_name, country, category AS segment, snapshot_date AS day
    FROM demand_history
    UNION SELECT 'salary_history', country, category, snapshot_date FROM salary_history
    UNION SELECT 'skill_history', country, category, snapshot_date FROM skill_history
    UNION SELECT 'role_skill_history', country, role_type, snapshot_date FROM role_skill_history
), spans AS (
    SELECT table_name, country, segment, min(day) AS earliest,
           max(max(day)) OVER (PARTITION BY table_name) AS latest
    FROM published GROUP BY table_name, country, segment
), due AS (
    SELECT *, unnest(generate_series(earliest, latest, INTERVAL 1 DAY))::DATE AS day FROM spans
), missed AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY table_name, country, segment ORDER BY day)
                         AS INT) AS run
    FROM due ANTI JOIN published USING (table_name, country, segment, day)
)
SELECT table_name, country, segment, min(day) AS gap_start, max(day) AS gap_end,
       CAST(count(*) AS INT) AS missing_days, bool_or(day = latest) AS still_open
FROM missed
GROUP BY table_name, country, segment, run

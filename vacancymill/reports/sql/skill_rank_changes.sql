WITH ranks AS (
    SELECT country, category, snapshot_date, skill,
           row_number() OVER (PARTITION BY country, category, snapshot_date
                              ORDER BY pct_of_postings DESC, skill) AS place
    FROM skill_history
), dates AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY country, category ORDER BY snapshot_date)
              AS previous_date
    FROM (SELECT DISTINCT country, category, snapshot_date FROM skill_history)
    QUALIFY previous_date IS NOT NULL
), now AS (
    SELECT dates.*, skill, place AS skill_rank
    FROM dates JOIN ranks USING (country, category, snapshot_date)
), earlier AS (
    SELECT dates.*, skill, place AS previous_rank
    FROM dates JOIN ranks USING (country, category)
    WHERE ranks.snapshot_date = previous_date
)
SELECT country, category, snapshot_date, skill, previous_date, skill_rank, previous_rank,
       CASE WHEN skill_rank <= 15 AND previous_rank <= 15 THEN 'stayed'
            WHEN skill_rank <= 15 THEN 'entered' ELSE 'left' END AS movement
FROM now FULL JOIN earlier USING (country, category, snapshot_date, previous_date, skill)
WHERE least(skill_rank, previous_rank) <= 15

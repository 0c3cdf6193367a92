WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS postings FROM {{held_skills}}
), links AS (
    SELECT a.skill, b.skill AS other
    FROM held AS a JOIN held AS b USING (job_id)
    GROUP BY a.skill, b.skill, a.postings, b.postings
    HAVING count(*) >= 2 AND 10 * count(*) >= a.postings + b.postings - count(*)
), reach AS (
    SELECT skill AS origin, skill FROM held
    UNION
    SELECT origin, other FROM reach JOIN links USING (skill)
)
SELECT skill, postings, min(origin) AS family, count(*) AS family_size
FROM reach JOIN (SELECT DISTINCT skill, postings FROM held) USING (skill)
GROUP BY ALL

WITH known AS (
    SELECT lower(canonical) AS skill, spelling FROM skill_aliases
    UNION SELECT lower(canonical), lower(canonical) FROM skill_aliases
), occurrences AS MATERIALIZED (
    SELECT *
    FROM known, (SELECT job_id, lower(concat(title, ' ', description)) AS text FROM bronze_job_postings)
    WHERE contains(text, lower(spelling))
), counts AS (
    SELECT skill, count(DISTINCT job_id) AS by_any, count(*) FILTER (spelling = skill) AS by_name
    FROM occurrences
    WHERE regexp_matches(text, '(^|[^a-z0-9])' || regexp_escape(lower(spelling)) || '($|[^a-z0-9])')
    GROUP BY skill
)
SELECT skill, spellings, coalesce(by_any, 0) AS postings,
       coalesce(by_any - by_name, 0) AS variant_only_postings
FROM (SELECT skill, list(spelling ORDER BY spelling) AS spellings FROM known GROUP BY skill)
LEFT JOIN counts USING (skill)

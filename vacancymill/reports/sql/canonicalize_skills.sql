WITH spellings AS (
    SELECT stored_skill, count(*) AS mentions,
           regexp_replace(stored_skill, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS trimmed
    FROM (SELECT unnest(skills) AS stored_skill FROM silver_job_postings)
    GROUP BY stored_skill
), named AS (
    SELECT stored_skill, coalesce(canonical, trimmed) AS canonical, spelling IS NOT NULL AS aliased,
           mentions
    FROM spellings LEFT JOIN skill_aliases ON spelling = lower(trimmed)
    WHERE trimmed != ''
)
SELECT *, count(DISTINCT canonical) OVER (PARTITION BY lower(canonical)) AS case_variants FROM named

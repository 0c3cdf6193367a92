-- Each non-blank element of "lists", with its canonical name and whether the text supports it.
WITH elements AS (
    SELECT job_id, lower(concat(title, ' ', description)) AS text,
           generate_subscripts(skills, 1) AS place,
           regexp_replace(unnest(skills), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS trimmed
    FROM lists
), named AS (
    SELECT elements.*, coalesce(canonical, trimmed) AS name
    FROM elements LEFT JOIN skill_aliases ON spelling = lower(trimmed)
    WHERE trimmed != ''
), variants AS (
    SELECT lower(canonical) AS skill, list(spelling) AS spellings FROM skill_aliases GROUP BY ALL
)
SELECT named.*,
       list_bool_or(list_transform(list_append(spellings, name), lambda spelling: regexp_matches(
           text, '(^|[^a-z0-9])' || regexp_escape(lower(spelling)) || '($|[^a-z0-9])'))) AS grounded
FROM named LEFT JOIN variants ON skill = lower(name)

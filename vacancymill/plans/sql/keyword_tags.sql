-- For each "id" in "postings", the terms that its text holds between word boundaries.
WITH needles AS (
    SELECT *, if(case_sensitive, term, lower(term)) AS needle FROM skill_terms
), texts AS (
    SELECT id, concat(title, ' ', description) AS exact, lower(exact) AS lowered FROM postings
), occurrences AS (
    SELECT id, term, term_order, needle, if(case_sensitive, exact, lowered) AS text
    FROM texts, needles
    WHERE contains(if(case_sensitive, exact, lowered), needle)
), hits AS (
    SELECT id, list(term ORDER BY term_order, term) AS tags
    FROM (SELECT *, string_split(text, needle) AS pieces FROM occurrences)
    WHERE list_bool_or(list_transform(range(1, len(pieces)), lambda i:
        regexp_matches(right(if(i > 1, needle, '') || pieces[i], 1), '[\pL\pN_]')
            != regexp_matches(needle, '^[\pL\pN_]')
        AND regexp_matches(left(pieces[i + 1] || if(i + 1 < len(pieces), needle, ''), 1), '[\pL\pN_]')
            != regexp_matches(needle, '[\pL\pN_]$')))
    GROUP BY id
)
SELECT id, coalesce(tags, []) AS tags FROM texts LEFT JOIN hits USING (id)

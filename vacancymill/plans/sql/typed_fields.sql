-- The rows of "postings" with the typed values of their raw fields.
SELECT *,
       salary_is_predicted = '1' AS typed_flag,
       CASE WHEN regexp_full_match(created,
                '(\d{4}-\d\d-\d\d|\d{8})([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?') AND created NOT LIKE '0000%'
            THEN CAST(try_strptime(left(replace(created, '-', ''), 8), '%Y%m%d') AS DATE)
       END AS typed_created,
       CASE WHEN regexp_matches(lower(description), '(^|[^\pL\pN_])hybrid($|[^\pL\pN_])')
            THEN 'hybrid'
            WHEN regexp_matches(lower(description), '(^|[^\pL\pN_])(remote|wfh)($|[^\pL\pN_])'
                || '|fully remote|work from home|100%[\pZ\t-\r\x{85}]*remote')
            THEN 'remote'
            WHEN regexp_matches(lower(description),
                '(^|[^\pL\pN_])on.?site($|[^\pL\pN_])|in.office|in the office')
            THEN 'on-site'
       END AS typed_work_type
FROM postings

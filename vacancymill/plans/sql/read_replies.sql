-- The rows of "replies" with the skill list and the role that their text gives.
WITH spans AS (
    SELECT *, regexp_extract(reply, '\[[^\]]*\]') AS span,
           trim(lower(regexp_replace(reply, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')),
                '"''`') AS label
    FROM replies
)
SELECT *,
       -- DuckDB would accept a trailing comma, NaN and Infinity, so those are looked for first.
       CASE WHEN NOT regexp_matches(regexp_replace(span, '"([^"\\]|\\.)*"', '0', 'g'),
                                    '(?i),\s*[\]}]|nan|inf')
            THEN list_transform(
                list_filter(json_extract(TRY_CAST(span AS JSON), '$[*]'),
                            lambda item: json_type(item) = 'VARCHAR'),
                lambda item: item ->> '$')
       END AS reply_skills,
       CASE WHEN label IN (SELECT role_type FROM role_types) THEN label
            WHEN reply IS NOT NULL THEN 'other' END AS reply_role
FROM spans

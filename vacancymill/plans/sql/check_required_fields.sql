SELECT fetch_id, -1 AS position, if(http_status = 200, 'bad_body', 'bad_status') AS reason,
       CAST([] AS VARCHAR[]) AS missing
FROM {{page_results}}
WHERE results IS NULL
UNION ALL
SELECT fetch_id, position, if(missing = [], 'null_id', 'missing_fields'), missing
FROM {{page_elements}}
WHERE missing != [] OR (element ->> '$.id') IS NULL

SELECT fetch_id, position,
       element ->> '$.id' AS job_id,
       element ->> '$.title' AS title,
       element ->> '$.description' AS description,
       element ->> '$.location.display_name' AS location,
       element ->> '$.company.display_name' AS company,
       CASE WHEN json_type(element, '$.salary_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(element ->> '$.salary_min' AS DOUBLE) END AS salary_min,
       CASE WHEN json_type(element, '$.salary_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(element ->> '$.salary_max' AS DOUBLE) END AS salary_max,
       element ->> '$.salary_is_predicted' AS salary_is_predicted,
       element ->> '$.created' AS created,
       element ->> '$.category.tag' AS category,
       fetched_at AS ingested_at,
       country,
       element ->> '$.redirect_url' AS redirect_url,
       element ->> '$.contract_type' AS contract_type
FROM {{page_elements}}
WHERE missing = [] AND (element ->> '$.id') IS NOT NULL

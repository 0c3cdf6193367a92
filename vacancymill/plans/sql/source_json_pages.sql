SELECT fetch_id, position, element ->> '$.id' AS job_id FROM {{page_elements}}

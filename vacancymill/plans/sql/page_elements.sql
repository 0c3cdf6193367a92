-- Each element of a readable page with the required keys that it lacks.
SELECT *, list_filter(['id', 'title', 'description', 'salary_is_predicted', 'created', 'category.tag'],
                      lambda path: json_exists(element, '$.' || path) IS NOT TRUE) AS missing
FROM (
    SELECT fetch_id, fetched_at, country, unnest(results) AS element,
           CAST(generate_subscripts(results, 1) - 1 AS INT) AS position
    FROM {{page_results}}
)

-- Each distinct page with its results array, which is null if the page is unreadable.
SELECT *,
       CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON), '$.results') = 'ARRAY'
            THEN json_extract(TRY_CAST(body AS JSON), '$.results[*]') END AS results
FROM (SELECT DISTINCT * FROM search_pages)

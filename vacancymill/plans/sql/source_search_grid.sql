WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT CAST(fetched_at AS DATE) AS fetch_date FROM search_pages),
         (SELECT unnest(['us', 'ca']) AS country),
         (SELECT unnest(['it-jobs', 'accounting-finance-jobs', 'engineering-jobs']) AS category)
), replies AS (
    SELECT *, CAST(fetched_at AS DATE) AS fetch_date FROM {{page_results}}
)
SELECT fetch_date, country, category,
       count(fetch_id) AS pages,
       count(fetch_id) - count(replies.results) AS failed_pages,
       CAST(coalesce(sum(len(replies.results)), 0) AS BIGINT) AS results,
       count(*) FILTER (page_no = 1) > 0 AND failed_pages = 0 AS complete
FROM grid LEFT JOIN replies USING (fetch_date, country, category)
GROUP BY fetch_date, country, category

SELECT country, category,
       CASE WHEN age > 30 THEN 'older' WHEN age > 7 THEN 'month' WHEN age > 0 THEN 'week'
            WHEN age = 0 THEN 'same_day' WHEN age < 0 THEN 'future' ELSE 'unknown' END AS lag_band,
       count(*) AS postings, avg(age) AS avg_lag_days, CAST(max(age) AS INT) AS max_lag_days
FROM (SELECT *, day - created AS age FROM {{dated_postings}})
GROUP BY ALL

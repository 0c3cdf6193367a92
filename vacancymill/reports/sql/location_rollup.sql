WITH places AS (
    SELECT *, string_split(location, ',') AS pieces,
           if(len(pieces) > 1, nullif(trim(pieces[-1], ' '), ''), NULL) AS region,
           nullif(trim(array_to_string(pieces[:-2], ','), ' '), '') AS place
    FROM silver_job_postings
)
SELECT CASE grouping(region, place) WHEN 0 THEN 'place' WHEN 1 THEN 'region' ELSE 'country' END
           AS level,
       country, region, place, count(*) AS postings,
       count(*) FILTER (work_type = 'remote') AS remote_postings,
       avg((salary_min + salary_max) / 2) AS avg_midpoint
FROM places
GROUP BY country, ROLLUP (region, place)

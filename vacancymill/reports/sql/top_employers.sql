WITH employers AS (
    SELECT country, category, lower(trim(company, ' ')) AS employer, count(*) AS postings
    FROM bronze_job_postings
    WHERE employer != ''
    GROUP BY ALL
)
SELECT country, category, employer, CAST(row_number() OVER by_size AS INT) AS employer_rank, postings,
       postings / sum(postings) OVER segment * 100 AS pct_of_postings,
       sum(postings) OVER by_size / sum(postings) OVER segment * 100 AS cumulative_pct
FROM employers
WINDOW segment AS (PARTITION BY country, category),
       by_size AS (PARTITION BY country, category ORDER BY postings DESC, employer)
QUALIFY employer_rank <= 15

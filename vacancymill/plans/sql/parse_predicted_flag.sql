SELECT salary_is_predicted AS raw, count(*) AS postings, salary_is_predicted = '1' AS parsed
FROM bronze_job_postings
GROUP BY salary_is_predicted

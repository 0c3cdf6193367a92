SELECT count(*) AS rows_scanned,
       count(*) FILTER (old.skills IS DISTINCT FROM new.skills) AS rows_changed,
       CAST(coalesce(sum(len(old.skills)), 0) AS BIGINT) AS mentions_before,
       CAST(coalesce(sum(len(new.skills)), 0) AS BIGINT) AS mentions_after,
       mentions_before - mentions_after AS mentions_dropped
FROM silver_job_postings AS old JOIN {{clean_skills}} AS new USING (job_id)
WHERE len(old.skills) > 0

WITH traits AS (
    SELECT job_id, ingested_at, country,
           list_transform([company, title, location],
                          lambda trait: coalesce(lower(trim(trait, ' ')), '')) AS described,
           if(list_contains(described, ''), [job_id], described) AS vacancy
    FROM bronze_job_postings
), marked AS (
    SELECT *, coalesce(date_diff('day', lag(ingested_at::DATE) OVER alike, ingested_at::DATE) > 30, true)
              AS is_first
    FROM traits
    WINDOW alike AS (PARTITION BY country, vacancy ORDER BY ingested_at, job_id)
), chains AS (
    SELECT *, count(*) FILTER (is_first)
              OVER (PARTITION BY country, vacancy ORDER BY ingested_at, job_id) AS chain_no
    FROM marked
)
SELECT job_id, first_value(job_id) OVER in_chain AS first_job_id,
       row_number() OVER in_chain - 1 AS repost_no,
       count(*) OVER (PARTITION BY country, vacancy, chain_no) AS chain_size
FROM chains
WINDOW in_chain AS (PARTITION BY country, vacancy, chain_no ORDER BY ingested_at, job_id)

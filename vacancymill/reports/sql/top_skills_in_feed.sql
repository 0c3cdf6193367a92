WITH postings AS (
    SELECT *, job_id AS id, count(*) OVER (PARTITION BY country, category) AS total_postings
    FROM {{first_feed_deliveries}}
    WHERE category IS NOT NULL
), shares AS (
    SELECT country, category, skill, count(*) AS skill_posting_count, total_postings,
           count(*) / total_postings * 100 AS pct_of_postings
    FROM (SELECT *, unnest(tags) AS skill FROM postings JOIN {{keyword_tags}} USING (id))
    GROUP BY country, category, skill, total_postings
)
SELECT *, CAST(row_number() OVER (PARTITION BY country, category
                                  ORDER BY pct_of_postings DESC, skill) AS INT) AS skill_rank
FROM shares
QUALIFY skill_rank <= 15

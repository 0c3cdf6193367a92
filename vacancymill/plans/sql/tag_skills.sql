WITH postings AS (SELECT DISTINCT arrival_seq AS id, title, description FROM posting_arrivals)
SELECT id AS arrival_seq, tags AS skills FROM {{keyword_tags}}

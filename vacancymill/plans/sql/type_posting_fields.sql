WITH postings AS (SELECT DISTINCT * FROM posting_arrivals)
SELECT arrival_seq, typed_flag AS salary_is_predicted, typed_created AS created
FROM {{typed_fields}}

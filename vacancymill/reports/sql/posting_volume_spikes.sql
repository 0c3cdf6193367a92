WITH counted AS {{count_ingest_history}}, days AS (
    SELECT CAST(unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS DATE)
           AS ingest_date
    FROM counted
), filled AS (
    SELECT segment.*, days.ingest_date, coalesce(new_postings, 0) AS new_postings
    FROM (SELECT DISTINCT country, category FROM counted) AS segment CROSS JOIN days
    LEFT JOIN counted ON counted.ingest_date = days.ingest_date AND counted.country = segment.country
                     AND counted.category IS NOT DISTINCT FROM segment.category
)
SELECT *, avg(new_postings) OVER this_week AS avg_7d,
       if(count(*) OVER weeks_before = 28, avg(new_postings) OVER weeks_before, NULL) AS baseline,
       coalesce(baseline > 0 AND new_postings > 2 * baseline, false) AS is_spike
FROM filled
WINDOW this_week AS (PARTITION BY country, category ORDER BY ingest_date ROWS 6 PRECEDING),
       weeks_before AS (PARTITION BY country, category ORDER BY ingest_date
                        ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)

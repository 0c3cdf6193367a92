WITH calls AS (
    SELECT *, date_trunc('minute', called_at) AS minute,
           sum(coalesce(total_tokens, 0)) OVER (PARTITION BY minute) AS minute_tokens
    FROM (SELECT DISTINCT * FROM model_calls)
)
SELECT CAST(called_at AS DATE) AS call_date, count(*) AS calls,
       count(reply) FILTER (http_status = 200) AS answered,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) - answered - rate_limited AS failed,
       CAST(sum(coalesce(total_tokens, 0)) AS BIGINT) AS tokens,
       CAST(max(minute_tokens) AS BIGINT) AS peak_minute_tokens,
       count(DISTINCT minute) FILTER (minute_tokens > 6000) AS minutes_over_limit,
       count(*) > 14400 AS over_daily_limit
FROM calls
GROUP BY call_date

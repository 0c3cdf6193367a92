SELECT time_bucket(INTERVAL 30 MINUTE, called_at) - to_minutes(earlier_by) AS window_start, task,
       count(*) AS calls, count(*) FILTER (http_status = 429) AS rate_limited,
       CAST(sum(coalesce(total_tokens, 0)) AS BIGINT) AS tokens,
       max(coalesce(retry_after_s, 5)) FILTER (http_status = 429) AS max_wait_s
FROM (SELECT *, unnest([0, 30]) AS earlier_by FROM (SELECT DISTINCT * FROM model_calls))
GROUP BY ALL

SELECT bot_name, count(*) AS hits,
  count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS status_2xx,
  count(*) FILTER (WHERE status_code BETWEEN 300 AND 399) AS status_3xx,
  count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS status_4xx,
  count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS status_5xx,
  count(*) FILTER (WHERE status_code IS NULL) AS status_none,
  CAST(count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) AS DOUBLE) / nullif(count(status_code), 0) AS failed_share
FROM access_logs WHERE is_ai_bot = 1 GROUP BY bot_name

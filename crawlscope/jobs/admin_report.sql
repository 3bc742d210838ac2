SELECT url_path, count(*) AS ai_access_count, count(DISTINCT bot_name) AS unique_bots,
       string_agg(DISTINCT bot_name, ',' ORDER BY bot_name) AS bot_names
FROM access_logs WHERE is_ai_bot = 1 AND timestamp >= TIMESTAMP '2026-08-31 00:00:00'
GROUP BY url_path ORDER BY ai_access_count DESC, url_path ASC LIMIT 1000

SELECT url_path, count(*) AS ai_access_count, count(DISTINCT bot_name) AS unique_bots,
       string_agg(DISTINCT bot_name, ',' ORDER BY bot_name) AS bot_names
FROM access_logs WHERE is_ai_bot = 1 GROUP BY url_path

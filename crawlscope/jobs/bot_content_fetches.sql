SELECT bot_name, url_path, arg_max_null(status_code, (timestamp, id)) AS status_code,
       count(*) AS hits, max(timestamp) AS last_seen
FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND is_ai_bot = 1 AND NOT (url_path IN ('/robots.txt', '/sitemap.xml'))
GROUP BY bot_name, url_path ORDER BY bot_name NULLS FIRST, last_seen DESC, url_path

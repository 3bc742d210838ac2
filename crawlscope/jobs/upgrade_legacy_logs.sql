SELECT id, timestamp, url_path, method, user_agent, is_ai_bot, bot_name, ip_hash, country, referer, status_code, is_other_bot, CAST(timestamp AS DATE) AS day FROM access_logs
UNION ALL
SELECT id, timestamp, url_path, method, user_agent, is_ai_bot, bot_name, ip_hash, country, referer,
       CAST(NULL AS INTEGER) AS status_code, 0 AS is_other_bot, CAST(timestamp AS DATE) AS day
FROM (SELECT DISTINCT * FROM legacy_logs) l WHERE id NOT IN (SELECT id FROM access_logs)

SELECT 'bot_content_coverage' AS report, (SELECT count(DISTINCT url_path) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-18 00:00:00' AND bot_name = 'GPTBot' AND NOT (url_path IN ('/robots.txt', '/sitemap.xml'))) AS row_count
UNION ALL SELECT 'user_agent_sightings', (SELECT least(count(*), 10) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND lower(user_agent) LIKE '%bingbot%')
UNION ALL SELECT 'bot_content_log', (SELECT count(*) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND bot_name = 'OAI-SearchBot' AND url_path <> '/robots.txt')
UNION ALL SELECT 'top_not_found_24h', (SELECT least(count(DISTINCT url_path), 15) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-31 00:00:00' AND status_code = 404)
UNION ALL SELECT 'bot_polling_split_24h', (SELECT count(DISTINCT coalesce(bot_name, chr(0))) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-31 00:00:00' AND is_ai_bot = 1)

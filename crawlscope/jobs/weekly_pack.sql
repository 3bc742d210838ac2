SELECT 'daily_audience' AS report, (SELECT count(DISTINCT CAST(timestamp AS DATE)) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00') AS row_count
UNION ALL SELECT 'bot_polling_split', (SELECT count(DISTINCT coalesce(bot_name, chr(0))) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND is_ai_bot = 1)
UNION ALL SELECT 'bot_content_fetches', (SELECT count(*) FROM (SELECT DISTINCT bot_name, url_path FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND is_ai_bot = 1 AND NOT (url_path IN ('/robots.txt', '/sitemap.xml'))))
UNION ALL SELECT 'human_pages', (SELECT count(DISTINCT url_path) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND is_ai_bot = 0 AND is_other_bot = 0 AND status_code = 200 AND (url_path = '/' OR url_path ILIKE '%.md' OR url_path ILIKE '%.md?%' OR url_path ILIKE '/llms%.txt'))
UNION ALL SELECT 'exposure_alerts', (SELECT least(count(DISTINCT url_path), 20) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND (status_code = 200
    AND url_path NOT IN ('/', '/robots.txt', '/sitemap.xml', '/llms.txt', '/LICENSE', '/DEPLOYMENT.md', '/index.md', '/.well-known/security.txt')
    AND NOT url_path ILIKE '/docs/%' AND NOT url_path ILIKE '/index.md?%'
    AND NOT url_path ILIKE '/DEPLOYMENT.md?%' AND NOT url_path ILIKE '/LICENSE?%'))
UNION ALL SELECT 'top_not_found', (SELECT least(count(DISTINCT url_path), 20) FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND status_code = 404)

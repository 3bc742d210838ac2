SELECT bot_name, count(*) AS hits,
       CAST(count(*) FILTER (WHERE url_path IN ('/robots.txt', '/sitemap.xml')) AS BIGINT) AS polling,
       CAST(count(*) FILTER (WHERE NOT (url_path IN ('/robots.txt', '/sitemap.xml'))) AS BIGINT) AS content_hits,
       count(DISTINCT url_path) AS unique_pages, max(timestamp) AS last_seen
FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND is_ai_bot = 1 GROUP BY bot_name ORDER BY hits DESC, bot_name NULLS FIRST

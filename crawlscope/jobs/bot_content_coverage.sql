SELECT url_path, count(*) AS hits, max(CAST(timestamp AS DATE)) AS last_fetch FROM access_logs
WHERE timestamp >= TIMESTAMP '2026-08-18 00:00:00' AND bot_name = 'GPTBot' AND NOT (url_path IN ('/robots.txt', '/sitemap.xml'))
GROUP BY url_path ORDER BY last_fetch DESC, hits DESC, url_path

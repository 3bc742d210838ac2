SELECT url_path, count(*) AS hits, max(timestamp) AS last_seen FROM access_logs
WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND is_ai_bot = 0 AND (url_path = '/' OR url_path ILIKE '%.md' OR url_path ILIKE '%.md?%' OR url_path ILIKE '/llms%.txt' OR url_path ILIKE '/llms%.txt?%') GROUP BY url_path ORDER BY hits DESC, url_path

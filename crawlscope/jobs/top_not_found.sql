SELECT url_path, count(*) AS hits, max(timestamp) AS last_seen FROM access_logs
WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND status_code = 404 GROUP BY url_path ORDER BY hits DESC, url_path LIMIT 20

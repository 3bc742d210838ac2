SELECT url_path, 200 AS status_code, count(*) AS hits, max(timestamp) AS last_seen FROM access_logs
WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND (status_code = 200
    AND url_path NOT IN ('/', '/robots.txt', '/sitemap.xml', '/llms.txt', '/LICENSE', '/DEPLOYMENT.md', '/index.md', '/.well-known/security.txt')
    AND NOT url_path ILIKE '/docs/%' AND NOT url_path ILIKE '/index.md?%'
    AND NOT url_path ILIKE '/DEPLOYMENT.md?%' AND NOT url_path ILIKE '/LICENSE?%')
GROUP BY url_path ORDER BY hits DESC, url_path LIMIT 20

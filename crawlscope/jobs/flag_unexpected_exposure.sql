SELECT id, coalesce((status_code = 200
    AND url_path NOT IN ('/', '/robots.txt', '/sitemap.xml', '/llms.txt', '/LICENSE', '/DEPLOYMENT.md', '/index.md', '/.well-known/security.txt')
    AND NOT url_path ILIKE '/docs/%' AND NOT url_path ILIKE '/index.md?%'
    AND NOT url_path ILIKE '/DEPLOYMENT.md?%' AND NOT url_path ILIKE '/LICENSE?%'), false) AS is_exposed FROM access_logs

SELECT id, coalesce(url_path IN ('/robots.txt', '/sitemap.xml'), false) AS is_polling FROM access_logs

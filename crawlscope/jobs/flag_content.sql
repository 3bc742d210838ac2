SELECT id, coalesce((url_path = '/' OR url_path ILIKE '%.md' OR url_path ILIKE '%.md?%' OR url_path ILIKE '/llms%.txt' OR url_path ILIKE '/llms%.txt?%'), false) AS is_content_full, coalesce((url_path = '/' OR url_path ILIKE '%.md' OR url_path ILIKE '%.md?%' OR url_path ILIKE '/llms%.txt'), false) AS is_content_weekly FROM access_logs

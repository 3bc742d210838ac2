SELECT id, path || coalesce(query, '') AS url_path, coalesce(substr(user_agent, 1, 500), '') AS user_agent, CASE WHEN referer IS NULL OR referer = '' THEN NULL ELSE substr(referer, 1, 500) END AS referer FROM (SELECT DISTINCT * FROM raw_requests)

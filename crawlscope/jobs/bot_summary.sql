SELECT bot_name, count(*) AS access_count, count(DISTINCT url_path) AS unique_pages,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM access_logs WHERE is_ai_bot = 1
GROUP BY bot_name ORDER BY access_count DESC, bot_name ASC NULLS FIRST

SELECT CAST(timestamp AS DATE) AS day, url_path, is_ai_bot, bot_name, is_other_bot, status_code,
       count(*) AS hits, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM access_logs
GROUP BY ALL

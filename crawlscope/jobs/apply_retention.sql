SELECT id, timestamp, url_path, method, user_agent, is_ai_bot, bot_name, ip_hash, country, referer, status_code, is_other_bot, CAST(timestamp AS DATE) AS day FROM access_logs WHERE CAST(timestamp AS DATE) >= DATE '2026-06-03'

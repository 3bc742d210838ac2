SELECT timestamp, url_path, country, user_agent FROM access_logs WHERE is_ai_bot = 0
ORDER BY timestamp DESC, id DESC LIMIT 50

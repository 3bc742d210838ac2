SELECT timestamp, bot_name, url_path, country FROM access_logs WHERE is_ai_bot = 1
ORDER BY timestamp DESC, id DESC LIMIT 50

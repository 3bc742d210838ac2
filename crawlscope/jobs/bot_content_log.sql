SELECT timestamp, url_path, status_code FROM access_logs
WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND bot_name = 'OAI-SearchBot' AND url_path <> '/robots.txt' ORDER BY timestamp DESC, id DESC

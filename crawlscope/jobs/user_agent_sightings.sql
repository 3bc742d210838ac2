SELECT timestamp, url_path, status_code, user_agent FROM access_logs
WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND lower(user_agent) LIKE '%bingbot%' ORDER BY timestamp DESC, id DESC LIMIT 10

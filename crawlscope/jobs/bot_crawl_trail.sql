SELECT timestamp, url_path, country FROM access_logs
WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' AND bot_name = 'GPTBot' ORDER BY timestamp, id

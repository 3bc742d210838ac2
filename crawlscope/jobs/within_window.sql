SELECT id, timestamp, url_path FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00'

SELECT bot_name, count(*) AS hits, count(DISTINCT url_path) AS pages,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM access_logs WHERE is_ai_bot = 1 AND timestamp >= TIMESTAMP '2026-08-25 00:00:00'
GROUP BY bot_name ORDER BY hits DESC, bot_name ASC NULLS FIRST

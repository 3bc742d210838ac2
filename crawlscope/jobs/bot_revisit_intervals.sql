WITH f AS (SELECT bot_name, url_path, timestamp, id FROM access_logs WHERE is_ai_bot = 1 AND NOT (url_path IN ('/robots.txt', '/sitemap.xml'))),
g AS (SELECT *, lag(timestamp) OVER (PARTITION BY bot_name, url_path ORDER BY timestamp, id) AS prev FROM f)
SELECT bot_name, url_path, count(*) AS fetches,
       median(epoch_us(timestamp) - epoch_us(prev)) / 3.6e9 AS median_gap_hours,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM g GROUP BY bot_name, url_path HAVING count(*) >= 2

WITH w AS (SELECT bot_name, CAST(date_trunc('week', CAST(timestamp AS DATE)) AS DATE) AS week, count(*) AS hits
  FROM access_logs WHERE is_ai_bot = 1 GROUP BY 1, 2)
SELECT a.bot_name, a.week, a.hits, coalesce(b.hits, 0) AS prev_hits, a.hits - coalesce(b.hits, 0) AS change
FROM w a LEFT JOIN w b ON b.bot_name IS NOT DISTINCT FROM a.bot_name AND b.week = a.week - INTERVAL 7 DAY

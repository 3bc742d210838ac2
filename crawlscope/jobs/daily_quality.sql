SELECT CAST(timestamp AS DATE) AS day, count(*) AS total,
       CAST(count(*) FILTER (WHERE is_ai_bot = 1) AS BIGINT) AS ai,
       CAST(count(*) FILTER (WHERE is_ai_bot = 0) AS BIGINT) AS humans_or_scanners,
       CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND (url_path = '/' OR url_path ILIKE '%.md' OR url_path ILIKE '%.md?%' OR url_path ILIKE '/llms%.txt' OR url_path ILIKE '/llms%.txt?%')) AS BIGINT) AS content_views
FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' GROUP BY 1 ORDER BY day DESC

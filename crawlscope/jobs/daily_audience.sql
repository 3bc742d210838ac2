SELECT CAST(timestamp AS DATE) AS day, count(*) AS total,
       CAST(coalesce(sum(is_ai_bot), 0) AS BIGINT) AS ai_bot,
       CAST(coalesce(sum(is_other_bot), 0) AS BIGINT) AS other_bot,
       CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND is_other_bot = 0) AS BIGINT) AS human,
       CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND is_other_bot = 0 AND status_code = 200 AND (url_path = '/' OR url_path ILIKE '%.md' OR url_path ILIKE '%.md?%' OR url_path ILIKE '/llms%.txt')) AS BIGINT) AS human_content_view
FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' GROUP BY 1 ORDER BY day DESC

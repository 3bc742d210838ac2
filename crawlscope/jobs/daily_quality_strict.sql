SELECT CAST(timestamp AS DATE) AS day, count(*) AS total,
       CAST(count(*) FILTER (WHERE is_ai_bot = 1 OR (lower(coalesce(user_agent, '')) LIKE '%googlebot%' OR lower(coalesce(user_agent, '')) LIKE '%google-inspectiontool%' OR lower(coalesce(user_agent, '')) LIKE '%google-extended%')) AS BIGINT) AS ai_reclassified,
       CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND NOT (lower(coalesce(user_agent, '')) LIKE '%googlebot%' OR lower(coalesce(user_agent, '')) LIKE '%google-inspectiontool%' OR lower(coalesce(user_agent, '')) LIKE '%google-extended%') AND (url_path = '/' OR url_path ILIKE '%.md' OR url_path ILIKE '%.md?%' OR url_path ILIKE '/llms%.txt' OR url_path ILIKE '/llms%.txt?%')) AS BIGINT) AS content_views_strict
FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-02 00:00:00' GROUP BY 1 ORDER BY day DESC

WITH p AS (SELECT *, CASE WHEN likes IS NOT NULL AND impressions IS NOT NULL AND impressions <> 0 THEN 100.0 * CAST(likes AS DOUBLE) / CAST(impressions AS DOUBLE) END AS rate_pct, CAST(date_trunc('week', CAST(posted_at AS DATE)) AS DATE) AS week FROM (SELECT DISTINCT * FROM posts))
SELECT pr.left_id, pr.right_id,
  CASE WHEN l.impressions IS NOT NULL AND r.impressions IS NOT NULL AND r.impressions <> 0 THEN CAST(l.impressions AS DOUBLE) / r.impressions END AS impression_ratio,
  CASE WHEN l.rate_pct IS NOT NULL AND r.rate_pct IS NOT NULL AND r.rate_pct <> 0 THEN l.rate_pct / r.rate_pct END AS rate_ratio
FROM (SELECT DISTINCT left_id, right_id FROM post_pairs) pr JOIN p l ON l.post_id = pr.left_id JOIN p r ON r.post_id = pr.right_id

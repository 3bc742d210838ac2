SELECT post_id, account_id, impressions, likes, rate_pct FROM (SELECT *, CASE WHEN likes IS NOT NULL AND impressions IS NOT NULL AND impressions <> 0 THEN 100.0 * CAST(likes AS DOUBLE) / CAST(impressions AS DOUBLE) END AS rate_pct, CAST(date_trunc('week', CAST(posted_at AS DATE)) AS DATE) AS week FROM (SELECT DISTINCT * FROM posts))

WITH p AS (SELECT *, CASE WHEN likes IS NOT NULL AND impressions IS NOT NULL AND impressions <> 0 THEN 100.0 * CAST(likes AS DOUBLE) / CAST(impressions AS DOUBLE) END AS rate_pct, CAST(date_trunc('week', CAST(posted_at AS DATE)) AS DATE) AS week FROM (SELECT DISTINCT * FROM posts)),
m AS (SELECT account_id, week, median(impressions) AS m_imp, median(rate_pct) AS m_rate FROM p GROUP BY 1, 2)
SELECT p.post_id, p.account_id, p.week,
  CASE WHEN p.impressions IS NULL OR p.rate_pct IS NULL THEN 'continue'
       WHEN p.impressions > m.m_imp AND p.rate_pct < m.m_rate THEN 'change'
       WHEN p.impressions < m.m_imp AND p.rate_pct > m.m_rate THEN 'continue'
       ELSE 'reduce' END AS action
FROM p JOIN m USING (account_id, week)

SELECT account_id, lower(regexp_replace(post_type, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS post_type,
  count(*) AS posts, count(rate_pct) AS rated,
  CASE WHEN count(rate_pct) > 0 THEN 100.0 * CAST(sum(likes) FILTER (WHERE rate_pct IS NOT NULL) AS DOUBLE)
       / CAST(sum(impressions) FILTER (WHERE rate_pct IS NOT NULL) AS DOUBLE) END AS pooled_rate,
  avg(rate_pct) AS mean_rate
FROM (SELECT *, CASE WHEN likes IS NOT NULL AND impressions IS NOT NULL AND impressions <> 0 THEN 100.0 * CAST(likes AS DOUBLE) / CAST(impressions AS DOUBLE) END AS rate_pct, CAST(date_trunc('week', CAST(posted_at AS DATE)) AS DATE) AS week FROM (SELECT DISTINCT * FROM posts)) GROUP BY 1, 2

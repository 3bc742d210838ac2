WITH g AS (WITH d AS (SELECT f.account_id, f.day, f.followers, f.followers - g.followers AS delta, (f.followers - g.followers) < 0 AS fell
FROM (SELECT DISTINCT * FROM followers) f LEFT JOIN (SELECT DISTINCT * FROM followers) g ON g.account_id = f.account_id AND g.day = f.day - INTERVAL 1 DAY), r AS (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week FROM d WHERE followers IS NOT NULL)
SELECT account_id, week, min(day) AS first_day, arg_min(followers, day) AS first_followers, max(day) AS last_day,
  arg_max(followers, day) AS last_followers, arg_max(followers, day) - arg_min(followers, day) AS change,
  count(*) FILTER (WHERE fell) AS falls
FROM r GROUP BY 1, 2),
p AS (SELECT *, CASE WHEN likes IS NOT NULL AND impressions IS NOT NULL AND impressions <> 0 THEN 100.0 * CAST(likes AS DOUBLE) / CAST(impressions AS DOUBLE) END AS rate_pct,
             CAST(date_trunc('week', CAST(posted_at AS DATE)) AS DATE) AS week FROM (SELECT DISTINCT * FROM posts)),
w AS (SELECT account_id, week, count(*) AS posts, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
             CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
             CASE WHEN count(rate_pct) > 0 THEN 100.0 * CAST(sum(likes) FILTER (WHERE rate_pct IS NOT NULL) AS DOUBLE)
                  / CAST(sum(impressions) FILTER (WHERE rate_pct IS NOT NULL) AS DOUBLE) END AS pooled_rate
      FROM p GROUP BY 1, 2)
SELECT g.account_id, g.week, g.change AS follower_change, g.falls, CAST(coalesce(w.posts, 0) AS BIGINT) AS posts,
       CAST(coalesce(w.impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(w.likes, 0) AS BIGINT) AS likes, w.pooled_rate
FROM g LEFT JOIN w USING (account_id, week)

WITH d AS (SELECT f.account_id, f.day, f.followers, f.followers - g.followers AS delta, (f.followers - g.followers) < 0 AS fell
FROM (SELECT DISTINCT * FROM followers) f LEFT JOIN (SELECT DISTINCT * FROM followers) g ON g.account_id = f.account_id AND g.day = f.day - INTERVAL 1 DAY), r AS (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week FROM d WHERE followers IS NOT NULL)
SELECT account_id, week, min(day) AS first_day, arg_min(followers, day) AS first_followers, max(day) AS last_day,
  arg_max(followers, day) AS last_followers, arg_max(followers, day) - arg_min(followers, day) AS change,
  count(*) FILTER (WHERE fell) AS falls
FROM r GROUP BY 1, 2

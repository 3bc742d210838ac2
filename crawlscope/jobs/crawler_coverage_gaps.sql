WITH f AS (
  SELECT d.path, l.timestamp FROM docs d JOIN access_logs l
    ON l.bot_name = 'GPTBot' AND (l.url_path = d.path OR starts_with(l.url_path, d.path || '?') OR starts_with(l.url_path, d.path || '#'))),
a AS (SELECT path, max(timestamp) AS last_fetch, count(*) FILTER (WHERE timestamp >= TIMESTAMP '2026-08-18 00:00:00') AS n FROM f GROUP BY path)
SELECT d.path, a.last_fetch, coalesce(a.n > 0, false) AS fetched_recently, CAST(coalesce(a.n, 0) AS BIGINT) AS fetches_14d
FROM docs d LEFT JOIN a USING (path)

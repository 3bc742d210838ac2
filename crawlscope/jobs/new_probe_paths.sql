WITH w AS (SELECT * FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00'),
c AS (SELECT DISTINCT url_path FROM w WHERE status_code = 404
      EXCEPT SELECT url_path FROM access_logs WHERE timestamp < TIMESTAMP '2026-08-25 00:00:00')
SELECT url_path, min(timestamp) AS first_seen, count(*) AS hits,
       count(DISTINCT CASE WHEN ip_hash <> '' THEN ip_hash END) AS clients
FROM w JOIN c USING (url_path) GROUP BY url_path ORDER BY hits DESC, url_path

WITH first AS (
  SELECT bot_name, regexp_extract(url_path, '^[^?#]*', 0) AS path, min(timestamp) AS first_fetch
  FROM access_logs WHERE is_ai_bot = 1 AND status_code IS DISTINCT FROM 404 GROUP BY 1, 2),
pages AS (SELECT path, CASE WHEN regexp_matches(markdown, '(?:公開|公開日)[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*:[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*(20[0-9]{2}-[0-9]{2}-[0-9]{2})') THEN regexp_extract(markdown, '(?:公開|公開日)[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*:[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*(20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1) END AS published FROM docs)
SELECT p.path, f.bot_name, p.published, f.first_fetch,
       CAST(CAST(f.first_fetch AS DATE) - try_strptime(p.published, '%Y-%m-%d')::DATE AS INTEGER) AS days_to_first_fetch
FROM pages p JOIN first f USING (path)

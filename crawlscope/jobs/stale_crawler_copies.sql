WITH updated AS (
    SELECT path, list_filter(
        list_transform(regexp_extract_all(markdown, '最終更新[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[:：][\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1), lambda d: try_cast(d AS DATE)),
        lambda d: d IS NOT NULL)[1] AS updated
    FROM docs
), fetches AS (
    SELECT split_part(url_path, '?', 1) AS path, bot_name, timestamp FROM access_logs
    WHERE is_ai_bot = 1 AND bot_name IS NOT NULL AND coalesce(status_code, 200) IN (200, 304)
), copies AS (
    SELECT path, bot_name, updated, max(timestamp) AS last_fetch,
           min(timestamp) FILTER (timestamp >= updated) AS refetched
    FROM updated JOIN fetches USING (path)
    WHERE updated IS NOT NULL
    GROUP BY ALL
)
SELECT path, bot_name, updated, last_fetch, refetched,
       CAST(CAST(refetched AS DATE) - updated AS INTEGER) AS days, refetched IS NULL AS is_stale
FROM copies

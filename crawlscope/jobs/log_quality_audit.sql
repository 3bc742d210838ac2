SELECT 'both_flags' AS rule, count(*) FILTER (WHERE is_ai_bot = 1 AND is_other_bot = 1) AS violations FROM access_logs
UNION ALL SELECT 'name_without_flag', count(*) FILTER (WHERE bot_name IS NOT NULL AND is_ai_bot = 0) FROM access_logs
UNION ALL SELECT 'flag_without_name', count(*) FILTER (WHERE is_ai_bot = 1 AND bot_name IS NULL) FROM access_logs
UNION ALL SELECT 'bad_flag', count(*) FILTER (WHERE NOT coalesce(is_ai_bot IN (0, 1) AND is_other_bot IN (0, 1), false)) FROM access_logs
UNION ALL SELECT 'bad_hash', count(*) FILTER (WHERE NOT coalesce(ip_hash = '' OR regexp_full_match(ip_hash, '[0-9a-f]{16}'), false)) FROM access_logs
UNION ALL SELECT 'long_agent', count(*) FILTER (WHERE length(user_agent) > 500) FROM access_logs
UNION ALL SELECT 'long_referer', count(*) FILTER (WHERE length(referer) > 500) FROM access_logs
UNION ALL SELECT 'empty_referer', count(*) FILTER (WHERE referer = '') FROM access_logs
UNION ALL SELECT 'status_before_migration', count(*) FILTER (WHERE status_code IS NOT NULL AND timestamp < TIMESTAMP '2026-07-06 14:39:00') FROM access_logs

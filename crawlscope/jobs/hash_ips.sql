SELECT id, CASE WHEN ip IS NULL OR ip = '' THEN '' ELSE substr(sha256(ip), 1, 16) END AS ip_hash FROM (SELECT DISTINCT * FROM raw_requests)

SELECT id, CASE WHEN timestamp IS NULL THEN 'missing_timestamp' WHEN path IS NULL THEN 'missing_path' ELSE 'missing_method' END AS reason
FROM (SELECT DISTINCT * FROM raw_requests) WHERE id IS NOT NULL AND (timestamp IS NULL OR path IS NULL OR method IS NULL)

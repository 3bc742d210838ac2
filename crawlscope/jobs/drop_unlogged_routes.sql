SELECT id, path FROM (SELECT DISTINCT * FROM raw_requests) WHERE NOT coalesce((starts_with(path, '/admin/') OR starts_with(path, '/static/')), false)

SELECT id, translate(CASE WHEN referer IS NULL OR referer = '' THEN NULL
    ELSE split_part(replace(replace(referer, 'https://', ''), 'http://', ''), '/', 1) END, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM access_logs

SELECT id, CASE WHEN (CASE path WHEN '/docs/craft-axes.md' THEN '/docs/growth-to-100.md' WHEN '/docs/failed-experiments.md' THEN '/docs/growth-to-100.md' WHEN '/docs/reply-activity-drives-growth.md' THEN '/docs/growth-to-100.md' WHEN '/docs/x-algorithm-reverse-engineered.md' THEN '/docs/growth-to-100.md' WHEN '/docs/learning-loop.md' THEN '/docs/weekly-review-template.md' WHEN '/docs/principles.md' THEN '/docs/weekly-review-template.md' WHEN '/docs/comparison.md' THEN '/docs/weekly-review-template.md' WHEN '/docs/system-overview.md' THEN '/about.md' WHEN '/docs/geo-learnings.md' THEN '/about.md' WHEN '/docs/geo-learnings-2.md' THEN '/about.md' WHEN '/llms-full.txt' THEN '/llms.txt' END) IS NOT NULL THEN 'redirect'
    WHEN path = '/.well-known/security.txt' THEN 'security_txt'
    WHEN path IN ('/', '') THEN 'home'
    WHEN ends_with(path, '.md') AND coalesce(regexp_matches(query, '(^\??|&)view(=|&|$)'), false) AND coalesce(upstream_status BETWEEN 200 AND 299, false) THEN 'view'
    ELSE 'raw' END AS route, CAST(coalesce(status_code, CASE WHEN (CASE path WHEN '/docs/craft-axes.md' THEN '/docs/growth-to-100.md' WHEN '/docs/failed-experiments.md' THEN '/docs/growth-to-100.md' WHEN '/docs/reply-activity-drives-growth.md' THEN '/docs/growth-to-100.md' WHEN '/docs/x-algorithm-reverse-engineered.md' THEN '/docs/growth-to-100.md' WHEN '/docs/learning-loop.md' THEN '/docs/weekly-review-template.md' WHEN '/docs/principles.md' THEN '/docs/weekly-review-template.md' WHEN '/docs/comparison.md' THEN '/docs/weekly-review-template.md' WHEN '/docs/system-overview.md' THEN '/about.md' WHEN '/docs/geo-learnings.md' THEN '/about.md' WHEN '/docs/geo-learnings-2.md' THEN '/about.md' WHEN '/llms-full.txt' THEN '/llms.txt' END) IS NOT NULL THEN 301
    WHEN path = '/.well-known/security.txt' THEN 200
    WHEN path IN ('/', '') THEN CASE WHEN coalesce(upstream_status BETWEEN 200 AND 299, false) THEN 200 ELSE 404 END
    WHEN ends_with(path, '.md') AND coalesce(regexp_matches(query, '(^\??|&)view(=|&|$)'), false) AND coalesce(upstream_status BETWEEN 200 AND 299, false) THEN 200
    ELSE upstream_status END) AS INTEGER) AS status_code FROM (SELECT DISTINCT * FROM raw_requests)

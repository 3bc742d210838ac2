SELECT id, (CASE path WHEN '/docs/craft-axes.md' THEN '/docs/growth-to-100.md' WHEN '/docs/failed-experiments.md' THEN '/docs/growth-to-100.md' WHEN '/docs/reply-activity-drives-growth.md' THEN '/docs/growth-to-100.md' WHEN '/docs/x-algorithm-reverse-engineered.md' THEN '/docs/growth-to-100.md' WHEN '/docs/learning-loop.md' THEN '/docs/weekly-review-template.md' WHEN '/docs/principles.md' THEN '/docs/weekly-review-template.md' WHEN '/docs/comparison.md' THEN '/docs/weekly-review-template.md' WHEN '/docs/system-overview.md' THEN '/about.md' WHEN '/docs/geo-learnings.md' THEN '/about.md' WHEN '/docs/geo-learnings-2.md' THEN '/about.md' WHEN '/llms-full.txt' THEN '/llms.txt' END) || coalesce(query, '') AS redirect_to FROM (SELECT DISTINCT * FROM raw_requests)

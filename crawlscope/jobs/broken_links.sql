WITH tags AS (
    SELECT page_id, unnest(regexp_extract_all(html, '(?i)<a\s[^>]*', 0)) AS tag FROM html_pages
), targets AS (
    SELECT page_id, regexp_extract(substr(regexp_extract(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*'')', 1), 2), '^[^?#"'']*') AS target FROM tags
), retired(target, redirect_to) AS (
    VALUES
        ('/docs/craft-axes.md', '/docs/growth-to-100.md'),
        ('/docs/failed-experiments.md', '/docs/growth-to-100.md'),
        ('/docs/reply-activity-drives-growth.md', '/docs/growth-to-100.md'),
        ('/docs/x-algorithm-reverse-engineered.md', '/docs/growth-to-100.md'),
        ('/docs/learning-loop.md', '/docs/weekly-review-template.md'),
        ('/docs/principles.md', '/docs/weekly-review-template.md'),
        ('/docs/comparison.md', '/docs/weekly-review-template.md'),
        ('/docs/system-overview.md', '/about.md'),
        ('/docs/geo-learnings.md', '/about.md'),
        ('/docs/geo-learnings-2.md', '/about.md'),
        ('/llms-full.txt', '/llms.txt')
)
SELECT page_id, target, CASE WHEN redirect_to IS NULL THEN 'missing' ELSE 'retired' END AS status, count(*) AS links, redirect_to
FROM targets LEFT JOIN retired USING (target)
WHERE regexp_matches(target, '(?i)^/([^/].*)?\.md$') AND (redirect_to IS NOT NULL OR target NOT IN (SELECT path FROM docs))
GROUP BY ALL

WITH h AS (SELECT id, translate(CASE WHEN referer IS NULL OR referer = '' THEN NULL
    ELSE split_part(replace(replace(referer, 'https://', ''), 'http://', ''), '/', 1) END, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM access_logs)
SELECT id, host, CASE WHEN host IS NULL THEN 'direct'
    WHEN host ILIKE '%chatgpt.com' OR host ILIKE '%chat.openai.com' OR host ILIKE '%claude.ai' OR host ILIKE '%perplexity.ai'
      OR host ILIKE '%gemini.google.com' OR host ILIKE '%copilot.microsoft.com' OR host ILIKE '%bing.com/chat'
      OR host ILIKE '%you.com' OR host ILIKE '%phind.com' OR host ILIKE '%kagi.com' THEN 'ai_search'
    WHEN host ILIKE '%google.%' OR host ILIKE '%bing.com' OR host ILIKE '%duckduckgo.com' OR host ILIKE '%yahoo.co.jp' OR host ILIKE '%yandex.%' THEN 'search'
    WHEN host ILIKE '%x.com' OR host = 't.co' OR host ILIKE '%twitter.com' OR host ILIKE '%note.com' OR host ILIKE '%zenn.dev'
      OR host ILIKE '%qiita.com' OR host ILIKE '%hatena.ne.jp' OR host ILIKE '%hatenablog.com' OR host ILIKE '%facebook.com'
      OR host ILIKE '%linkedin.com' OR host ILIKE '%reddit.com' THEN 'social'
    WHEN host ILIKE '%pages.dev' THEN 'internal'
    ELSE 'other' END AS category FROM h

WITH f AS (
  SELECT is_ai_bot, is_other_bot, status_code, user_agent,
         coalesce((url_path IN ('/api', '/query')
    OR url_path ILIKE '%.env%'
    OR url_path ILIKE '%.aws%'
    OR url_path ILIKE '%.git%'
    OR url_path ILIKE '%/credentials%'
    OR url_path ILIKE '%/wp-%'
    OR url_path ILIKE '%/wp/%'
    OR url_path ILIKE '%/wordpress/%'
    OR url_path ILIKE '%/blog/%'
    OR url_path ILIKE '%xmlrpc.php%'
    OR url_path ILIKE '//%'
    OR url_path ILIKE '%.php%'
    OR url_path ILIKE '%.asp%'
    OR url_path ILIKE '%.aspx%'
    OR url_path ILIKE '%.jsp%'
    OR url_path ILIKE '%.cgi%'
    OR url_path ILIKE '%.js%'
    OR url_path ILIKE '%.css%'
    OR url_path ILIKE '%.jsx%'
    OR url_path ILIKE '%.tsx%'
    OR url_path ILIKE '%.config%'
    OR url_path ILIKE '%.conf%'
    OR url_path ILIKE '%.ini%'
    OR url_path ILIKE '%.yml%'
    OR url_path ILIKE '%.yaml%'
    OR url_path ILIKE '%/_environment%'
    OR url_path ILIKE '/www/%'
    OR url_path ILIKE '/uat/%'
    OR url_path ILIKE '/tmp/%'
    OR url_path ILIKE '/test/%'
    OR url_path ILIKE '/staging/%'
    OR url_path ILIKE '/webroot/%'
    OR url_path ILIKE '/webmail/%'
    OR url_path ILIKE '%/phpinfo%'
    OR url_path ILIKE '%/info'
    OR url_path ILIKE '%/info.%'
    OR url_path ILIKE '%/info/%'
    OR url_path ILIKE '%/info?%'
    OR url_path ILIKE '%/_profiler/%'
    OR url_path ILIKE '/graphql%'
    OR url_path ILIKE '/api/%'
    OR url_path ILIKE '/api?%'
    OR url_path ILIKE '%.map'
    OR url_path ILIKE '%.map?%'
    OR url_path ILIKE '%.toml%'
    OR url_path ILIKE '/env.%'
    OR url_path ILIKE '%.dev.vars%'
    OR url_path ILIKE '/package%'
    OR url_path ILIKE '/wrangler%'
    OR url_path ILIKE '/tsconfig%'
    OR url_path ILIKE '/firebase.json%'
    OR url_path ILIKE '/vercel.json%'
    OR url_path ILIKE '/asset-manifest%'
    OR url_path ILIKE '/manifest.json%'
    OR url_path ILIKE '/composer.json%'
    OR url_path ILIKE '/queries/%'
    OR url_path ILIKE '/schema/%'
    OR url_path ILIKE '%.mjs%'
    OR url_path ILIKE '%.cjs%'
    OR url_path ILIKE '/.npmrc%'
    OR url_path ILIKE '/actuator%'
    OR url_path ILIKE '/.well-known/apple-app-site%'
    OR url_path ILIKE '/.well-known/assetlinks%'
    OR url_path ILIKE '/.well-known/oauth-%'
    OR url_path ILIKE '/.well-known/openid-%'
    OR url_path ILIKE '/api-docs%'
    OR url_path ILIKE '/asyncapi.json%'
    OR url_path ILIKE '/postman.json%'
    OR url_path ILIKE '/build-manifest.json%'
    OR url_path ILIKE '/_payload.json%'
    OR url_path ILIKE '/__manifest%'
    OR url_path ILIKE '/_app/version.json%'
    OR url_path ILIKE '/query?%'
    OR url_path ILIKE '/__query%'), false) AS noise,
         coalesce((url_path = '/' OR url_path ILIKE '%.md' OR url_path ILIKE '%.md?%' OR url_path ILIKE '/llms%.txt' OR url_path ILIKE '/llms%.txt?%'), false) AS content,
         coalesce((url_path = '/' OR url_path ILIKE '%.md' OR url_path ILIKE '%.md?%' OR url_path ILIKE '/llms%.txt'), false) AS weekly,
         coalesce((lower(coalesce(user_agent, '')) LIKE '%googlebot%' OR lower(coalesce(user_agent, '')) LIKE '%google-inspectiontool%' OR lower(coalesce(user_agent, '')) LIKE '%google-extended%'), false) AS google
  FROM access_logs)
SELECT 'ai' AS audience, CAST(count(*) FILTER (WHERE is_ai_bot = 1) AS BIGINT) AS rows FROM f
UNION ALL SELECT 'non_ai', CAST(count(*) FILTER (WHERE is_ai_bot = 0) AS BIGINT) FROM f
UNION ALL SELECT 'non_scanner', CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND NOT noise) AS BIGINT) FROM f
UNION ALL SELECT 'content', CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND content) AS BIGINT) FROM f
UNION ALL SELECT 'content_strict', CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND content AND NOT google) AS BIGINT) FROM f
UNION ALL SELECT 'human', CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND is_other_bot = 0) AS BIGINT) FROM f
UNION ALL SELECT 'human_served', CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND is_other_bot = 0 AND status_code = 200 AND weekly) AS BIGINT) FROM f
UNION ALL SELECT 'human_lenient', CAST(count(*) FILTER (WHERE is_ai_bot = 0 AND (is_other_bot IS NULL OR is_other_bot = 0) AND (status_code IS NULL OR status_code = 200) AND content) AS BIGINT) FROM f

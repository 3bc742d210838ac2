WITH r AS (
  SELECT CAST(timestamp AS DATE) AS day, count(*) AS total,
         count(*) FILTER (WHERE is_ai_bot = 1) AS ai_bots, count(*) FILTER (WHERE is_ai_bot = 0) AS humans_or_scanners,
         count(*) FILTER (WHERE is_ai_bot = 0 AND NOT coalesce((url_path IN ('/api', '/query')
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
    OR url_path ILIKE '/__query%'), false)) AS legit_humans
  FROM access_logs WHERE timestamp >= TIMESTAMP '2026-08-25 00:00:00' GROUP BY 1 ORDER BY day DESC LIMIT 50),
n AS (SELECT count(*) AS c FROM r),
body AS (SELECT CAST(5 + row_number() OVER (ORDER BY day DESC) AS INTEGER) AS line_no,
           concat_ws(chr(9), strftime(day, '%Y-%m-%d'), CAST(total AS VARCHAR), CAST(ai_bots AS VARCHAR),
                     CAST(humans_or_scanners AS VARCHAR), CAST(legit_humans AS VARCHAR)) AS line FROM r)
SELECT 1 AS line_no, '# Daily Summary' AS line
UNION ALL SELECT 2, ''
UNION ALL SELECT 3, CASE WHEN c = 0 THEN '(no rows)' ELSE 'view=daily days=7 count=' || c || ' limit=50' END FROM n
UNION ALL SELECT 4, '' FROM n WHERE c > 0
UNION ALL SELECT 5, concat_ws(chr(9), 'day', 'total', 'ai_bots', 'humans_or_scanners', 'legit_humans') FROM n WHERE c > 0
UNION ALL SELECT line_no, line FROM body

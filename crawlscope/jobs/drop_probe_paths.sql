SELECT id, path FROM (SELECT DISTINCT * FROM raw_requests) WHERE NOT coalesce((regexp_matches(path, '(?i)\.(env|aws|git)') OR regexp_matches(path, '(?i)/wp[-/]') OR regexp_matches(path, '(?i)/(wordpress|blog)/') OR regexp_matches(path, '(?i)^//') OR regexp_matches(path, '(?i)\.(php|asp|aspx|jsp|cgi)($|/)') OR regexp_matches(path, '(?i)\.(js|css|jsx|tsx)$') OR regexp_matches(path, '(?i)\.(config|conf|ini|yml|yaml)$') OR regexp_matches(path, '(?i)/_environment') OR regexp_matches(path, '(?i)^/(www|uat|tmp|test|staging|webroot|webmail)/') OR regexp_matches(path, '(?i)/phpinfo') OR regexp_matches(path, '(?i)/info(\.|$|/)') OR regexp_matches(path, '(?i)/_profiler/') OR regexp_matches(path, '(?i)\.(php|asp|aspx|jsp|cgi)\.(bak|old|save|orig)$') OR regexp_matches(path, '(?i)\.(php|asp|aspx|jsp|cgi)~$') OR regexp_matches(path, '(?i)^/(graphql|api)(/|$)') OR regexp_matches(path, '(?i)\.map$') OR regexp_matches(path, '(?i)\.(ts|toml)$') OR regexp_matches(path, '(?i)/\.dev\.vars') OR regexp_matches(path, '(?i)^/env\.') OR regexp_matches(path, '(?i)^/(package(-lock)?\.json|wrangler\.toml|tsconfig\.json|firebase\.json|vercel\.json|asset-manifest\.json|manifest\.json|composer\.json)$') OR regexp_matches(path, '(?i)^/(queries|schema)/') OR regexp_matches(path, '(?i)\.(mjs|cjs)$') OR regexp_matches(path, '(?i)^/\.npmrc') OR regexp_matches(path, '(?i)^/actuator(/|$)') OR regexp_matches(path, '(?i)^/\.well-known/(apple-app-site-association|assetlinks\.json|oauth-authorization-server|openid-configuration)') OR regexp_matches(path, '(?i)^/(api-docs|asyncapi\.json|postman\.json|build-manifest\.json|_payload\.json|__manifest|_app/version\.json)$') OR regexp_matches(path, '(?i)^/(query|__query)$') OR contains(path, '/credentials') OR contains(path, 'xmlrpc.php')), false)

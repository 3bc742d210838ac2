SELECT id, query FROM (SELECT DISTINCT * FROM raw_requests) WHERE NOT coalesce(regexp_matches(query, '(?i)(^|[?&])(phpinfo|xdebug|debug|cmd|shell|eval)(=|&|$)'), false)

SELECT path, CASE WHEN regexp_matches(markdown, '(?:^|[\n\r\x{2028}\x{2029}])#[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+([^\n\r\x{2028}\x{2029}]+)') THEN regexp_replace(regexp_extract(markdown, '(?:^|[\n\r\x{2028}\x{2029}])#[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+([^\n\r\x{2028}\x{2029}]+)', 1), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') ELSE 'Untitled' END AS title FROM docs

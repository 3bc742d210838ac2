SELECT path, CASE WHEN regexp_matches(markdown, '(?:公開|公開日)[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*:[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*(20[0-9]{2}-[0-9]{2}-[0-9]{2})') THEN regexp_extract(markdown, '(?:公開|公開日)[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*:[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*(20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1) ELSE '2026-05-06' END AS published FROM docs

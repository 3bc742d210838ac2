WITH f AS (SELECT path, CASE WHEN regexp_matches(markdown, '(?:^|[\n\r\x{2028}\x{2029}])#[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+([^\n\r\x{2028}\x{2029}]+)') THEN regexp_replace(regexp_extract(markdown, '(?:^|[\n\r\x{2028}\x{2029}])#[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+([^\n\r\x{2028}\x{2029}]+)', 1), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') ELSE 'Untitled' END AS title, CASE WHEN regexp_matches(markdown, '>[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*\*\*TL;DR[：:]?\*\*[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*[：:]?[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([^\n]+(?:\n>[^\n]+)*)') THEN substr(replace(regexp_replace(regexp_extract(markdown, '>[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*\*\*TL;DR[：:]?\*\*[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*[：:]?[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([^\n]+(?:\n>[^\n]+)*)', 1), '\n>[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*', ' ', 'g'), '**', ''), 1, 300) WHEN regexp_matches(markdown, '(?:^|\n)[\t\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([^\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}#>][^\n]*)') THEN substr(regexp_replace(regexp_extract(markdown, '(?:^|\n)[\t\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([^\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}#>][^\n]*)', 1), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'), 1, 200) ELSE 'No description' END AS description, CASE WHEN regexp_matches(markdown, '(?:公開|公開日)[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*:[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*(20[0-9]{2}-[0-9]{2}-[0-9]{2})') THEN regexp_extract(markdown, '(?:公開|公開日)[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*:[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*(20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1) ELSE '2026-05-06' END AS published FROM docs)
SELECT path, CASE WHEN path = '/about.md' THEN to_json({'@context': 'https://schema.org', '@type': 'ProfilePage',
      'mainEntity': {'@type': 'Person', 'name': 'Site Author', 'url': 'https://site.example' || path,
                     'sameAs': ['https://site.example/author'], 'description': description},
      'inLanguage': 'ja', 'isAccessibleForFree': true})::VARCHAR
  ELSE to_json({'@context': 'https://schema.org', '@type': 'TechArticle', 'headline': title, 'description': description,
      'url': 'https://site.example' || path, 'mainEntityOfPage': 'https://site.example' || path, 'datePublished': published,
      'license': 'https://creativecommons.org/licenses/by/4.0/', 'inLanguage': 'ja', 'isAccessibleForFree': true,
      'author': {'@type': 'Person', 'name': 'Site Author', 'url': 'https://site.example/author'},
      'publisher': {'@type': 'Person', 'name': 'Site Author', 'url': 'https://site.example/author'},
      'encoding': {'@type': 'MediaObject', 'contentUrl': path, 'encodingFormat': 'text/markdown'},
      'keywords': 'weekly review, follower growth'})::VARCHAR END AS json_ld FROM f

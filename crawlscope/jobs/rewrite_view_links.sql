WITH p AS (
  SELECT page_id, regexp_extract_all(html, 'href="([^"]+)"', 1) AS vals, regexp_split_to_array(html, 'href="[^"]+"') AS parts
  FROM html_pages)
SELECT page_id, array_to_string(list_transform(range(1, len(parts) + 1),
    lambda i: parts[i] || coalesce('href="' || (CASE WHEN regexp_matches(vals[i], '(?i)^(https?:|mailto:|tel:|#)') OR contains(vals[i], '?view')
          OR NOT ends_with(split_part(split_part(vals[i], '#', 1), '?', 1), '.md') THEN vals[i]
     ELSE split_part(vals[i], '#', 1) || CASE WHEN contains(split_part(vals[i], '#', 1), '?') THEN '&' ELSE '?' END || 'view'
          || CASE WHEN contains(vals[i], '#') THEN '#' || split_part(vals[i], '#', 2) ELSE '' END END) || '"', '')), '') AS html
FROM p

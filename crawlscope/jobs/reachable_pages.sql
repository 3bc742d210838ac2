WITH RECURSIVE links AS (
  SELECT DISTINCT path AS src, unnest(regexp_extract_all(markdown, '\]\((/[^)#?]*)(?:[#?][^)]*)?\)', 1)) AS dst FROM docs),
edges AS (SELECT DISTINCT src, dst FROM links WHERE dst IN (SELECT path FROM docs)),
bfs(path, hops) AS (
  SELECT path, 0 FROM docs WHERE path = '/index.md'
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN edges e ON e.src = b.path
  WHERE b.hops < (SELECT count(*) FROM docs))
SELECT path, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY path

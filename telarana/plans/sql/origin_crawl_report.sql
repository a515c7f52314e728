-- Pending, visited and failed URLs per origin.
WITH rows AS (
  SELECT f.url, 'pending' AS kind FROM crawl_frontier f
  WHERE NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = f.url)
    AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = f.url)
  UNION ALL SELECT url, 'visited' FROM visited_pages
  UNION ALL SELECT url, 'failed' FROM crawl_errors
  UNION ALL SELECT url, 'none' FROM crawl_frontier
)
SELECT lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS origin,
  count(*) FILTER (WHERE kind = 'pending') AS pending,
  count(*) FILTER (WHERE kind = 'visited') AS visited,
  count(*) FILTER (WHERE kind = 'failed') AS failed,
  count(*) FILTER (WHERE kind = 'visited') > 0 AS known
FROM rows GROUP BY 1

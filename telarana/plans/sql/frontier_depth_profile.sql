-- Pending frontier size by depth and root flag.
SELECT f.depth, f.baseDomain, count(*) AS urls, count(DISTINCT lower(regexp_extract(f.url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(f.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1)) AS origins
FROM crawl_frontier f
WHERE NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = f.url)
  AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = f.url)
GROUP BY f.depth, f.baseDomain

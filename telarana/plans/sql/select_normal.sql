-- The first 1016 pending URLs by depth, then URL in binary order.
SELECT f.url, f.depth FROM crawl_frontier f
WHERE NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = f.url)
  AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = f.url)
ORDER BY f.depth, f.url
LIMIT 1016

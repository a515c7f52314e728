-- Pending frontier rows: queued URLs that are neither visited nor failed.
SELECT f.url, f.depth FROM crawl_frontier f
WHERE NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = f.url)
  AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = f.url)

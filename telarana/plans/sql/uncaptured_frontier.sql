-- Pending URLs that no capture answers.
SELECT f.url, f.depth, lower(regexp_extract(f.url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(f.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS origin FROM crawl_frontier f
WHERE NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = f.url)
  AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = f.url)
  AND NOT EXISTS (SELECT 1 FROM capture_log c WHERE c.url = f.url)

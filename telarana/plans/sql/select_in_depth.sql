-- Pending non-root URLs whose origin has a visited page.
WITH known AS (SELECT DISTINCT lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS origin FROM visited_pages)
SELECT f.url, f.depth FROM crawl_frontier f
WHERE NOT f.baseDomain
  AND NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = f.url)
  AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = f.url)
  AND lower(regexp_extract(f.url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(f.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) IN (SELECT origin FROM known)

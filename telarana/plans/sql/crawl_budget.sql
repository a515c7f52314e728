-- Per origin, the first 200 pending URLs by (depth, url).
WITH p AS (
  SELECT f.url, f.depth, lower(regexp_extract(f.url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(f.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS origin FROM crawl_frontier f
  WHERE NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = f.url)
    AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = f.url)
), r AS (
  SELECT url, origin, depth, CAST(row_number() OVER (PARTITION BY origin ORDER BY depth, url) AS INTEGER) AS rank FROM p
)
SELECT url, origin, depth, rank FROM r WHERE rank <= 200

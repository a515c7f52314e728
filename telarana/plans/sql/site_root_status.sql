-- Per origin: its root URLs and whether they are visited, failed or queued.
WITH all_urls AS (
  SELECT url FROM crawl_frontier UNION SELECT url FROM visited_pages UNION SELECT url FROM crawl_errors
), roots AS (
  SELECT url, lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS origin, regexp_matches(url, '(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?/?(?:;[^/?#]*)?(?:[?#].*)?\z') AS is_root FROM all_urls
), flags AS (
  SELECT r.origin, r.url, r.is_root,
    EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = r.url) AS v,
    EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = r.url) AS e,
    EXISTS (SELECT 1 FROM crawl_frontier f WHERE f.url = r.url) AS f
  FROM roots r
), agg AS (
  SELECT origin,
    count(*) FILTER (WHERE is_root) AS root_urls,
    count(*) FILTER (WHERE is_root AND v) AS visited,
    count(*) FILTER (WHERE is_root AND e) AS failed,
    count(*) FILTER (WHERE is_root AND f AND NOT v AND NOT e) AS queued
  FROM flags GROUP BY origin
)
SELECT origin, root_urls, visited, failed, queued,
  CASE WHEN visited > 0 THEN 'visited' WHEN failed > 0 THEN 'failed' WHEN queued > 0 THEN 'queued' ELSE 'unknown' END AS status
FROM agg

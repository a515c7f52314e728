-- Origin and root flag of every distinct URL of the state tables and the capture log.
WITH u AS (
  SELECT url FROM crawl_frontier UNION SELECT url FROM visited_pages
  UNION SELECT url FROM crawl_errors UNION SELECT url FROM capture_log
)
SELECT url, lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS origin, regexp_matches(url, '(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?/?(?:;[^/?#]*)?(?:[?#].*)?\z') AS is_root FROM u

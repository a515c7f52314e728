-- Broken invariants of the three state tables.
WITH rows AS (
  SELECT 'frontier' AS "table", url, baseDomain, depth FROM crawl_frontier
  UNION ALL SELECT 'visited', url, baseDomain, NULL FROM visited_pages
  UNION ALL SELECT 'errors', url, baseDomain, NULL FROM crawl_errors
), problems AS (
  SELECT 'frontier' AS "table", url, 'queued_but_finished' AS problem FROM crawl_frontier
    WHERE url IN (SELECT url FROM visited_pages) OR url IN (SELECT url FROM crawl_errors)
  UNION ALL SELECT 'visited', url, 'visited_and_failed' FROM visited_pages WHERE url IN (SELECT url FROM crawl_errors)
  UNION ALL SELECT 'errors', url, 'visited_and_failed' FROM crawl_errors WHERE url IN (SELECT url FROM visited_pages)
  UNION ALL SELECT "table", url, 'root_flag_mismatch' FROM rows WHERE baseDomain IS NULL OR baseDomain <> regexp_matches(url, '(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?/?(?:;[^/?#]*)?(?:[?#].*)?\z')
  UNION ALL SELECT "table", url, 'negative_depth' FROM rows WHERE depth < 0
  UNION ALL SELECT "table", url, 'duplicate_url' FROM rows GROUP BY "table", url HAVING count(*) > 1
)
SELECT DISTINCT "table", url, problem FROM problems

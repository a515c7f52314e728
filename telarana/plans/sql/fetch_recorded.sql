-- Pending URLs answered by their newest capture; a URL never captured is a 404.
WITH pending AS (
  SELECT url FROM crawl_frontier f
  WHERE NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = f.url)
    AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = f.url)
), newest AS (
  SELECT * FROM (SELECT DISTINCT * FROM capture_log)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetchedAt DESC) = 1
)
SELECT p.url,
       CASE WHEN n.url IS NULL THEN 404 ELSE n.status END AS status,
       n.charset, n.body, n.failure, n.message, n.fetchedAt
FROM pending p LEFT JOIN newest n ON n.url = p.url

-- The next normal round takes 1016 pending URLs, in runs for 8 tasks of at most 200 URLs. Its URLs and tasks per origin.
WITH pending AS (
  SELECT f.url, f.depth,
    lower(regexp_extract(f.url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(f.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS origin
  FROM crawl_frontier f
  WHERE NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = f.url)
    AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = f.url)
), chosen AS (SELECT *, row_number() OVER (ORDER BY depth, url) - 1 AS place FROM pending QUALIFY place < 1016),
size AS (SELECT least(count(*) // least(8, count(*)), 200) AS urls FROM chosen),
tasks AS (SELECT origin, place // (SELECT urls FROM size) AS task, count(*) AS n FROM chosen GROUP BY ALL)
SELECT p.origin, p.pending, coalesce(t.selected, 0)::BIGINT AS selected, coalesce(t.tasks, 0) AS tasks, coalesce(t.largest, 0) AS largest
FROM (SELECT origin, count(*) AS pending FROM pending GROUP BY 1) p
LEFT JOIN (SELECT origin, sum(n) AS selected, count(*) AS tasks, max(n) AS largest FROM tasks GROUP BY 1) t USING (origin)

-- Pages whose non-empty content equals another page's content.
WITH g AS (
  SELECT content, count(*) AS group_size, min(url) AS group_first FROM visited_pages
  WHERE content <> '' GROUP BY content HAVING count(*) >= 2
)
SELECT v.url, g.group_first, g.group_size FROM visited_pages v JOIN g ON v.content = g.content

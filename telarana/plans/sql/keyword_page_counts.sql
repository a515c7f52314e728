-- Pages and uses per non-empty stored keyword.
WITH items AS (SELECT url, unnest(meta.keywords) AS keyword FROM visited_pages)
SELECT keyword, count(DISTINCT url) AS pages, count(*) AS uses FROM items WHERE keyword <> '' GROUP BY keyword

-- Stored keyword lists in long form, one row per item with its 1-based position.
SELECT url, CAST(i AS INTEGER) AS position, meta.keywords[i] AS keyword
FROM (SELECT url, meta, generate_subscripts(meta.keywords, 1) AS i FROM visited_pages WHERE meta.keywords IS NOT NULL)

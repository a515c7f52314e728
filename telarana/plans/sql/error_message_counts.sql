-- Rows and distinct origins per (errorType, message) of the error table.
SELECT errorType, message, count(*) AS urls, count(DISTINCT lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1)) AS origins
FROM crawl_errors GROUP BY errorType, message

-- Failed URLs per error type and origin, with first and last failure time.
SELECT errorType, lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS origin, count(*) AS urls, min(lastVisited) AS first_failed, max(lastVisited) AS last_failed
FROM crawl_errors GROUP BY ALL

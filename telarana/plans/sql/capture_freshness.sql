-- Per origin: distinct captures, URLs, recaptured URLs, first and last capture.
WITH d AS (SELECT DISTINCT * FROM capture_log),
per_url AS (SELECT url, count(*) AS n, min(fetchedAt) AS first, max(fetchedAt) AS last FROM d GROUP BY url)
SELECT lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || '://' || regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS origin, sum(n)::BIGINT AS captures, count(*) AS urls, count(*) FILTER (WHERE n > 1) AS recaptured,
  min(first) AS first_capture, max(last) AS last_capture
FROM per_url GROUP BY 1

-- The error table plus records of URLs whose newest capture failed, never replacing stored rows.
WITH c AS (
  SELECT *,
    CASE WHEN charset IS NULL THEN 'utf-8'
         WHEN lower(trim(charset)) IN ('utf-8', 'utf8') THEN 'utf-8'
         WHEN lower(trim(charset)) IN ('iso-8859-1', 'latin1', 'latin-1') THEN 'iso-8859-1'
         WHEN lower(trim(charset)) IN ('windows-1252', 'cp1252') THEN 'windows-1252'
    END AS kind
  FROM capture_log
), d AS (
  SELECT *,
    CASE WHEN body IS NULL THEN NULL
         WHEN kind IS NULL THEN 'LookupError'
         WHEN kind = 'utf-8' AND try(decode(body)) IS NULL THEN 'UnicodeDecodeError'
         WHEN kind = 'windows-1252' AND regexp_matches(hex(body), '^(?:..)*?(?:81|8D|8F|90|9D)') THEN 'UnicodeDecodeError'
    END AS decode_error,
    CASE WHEN body IS NULL THEN NULL
         WHEN kind IS NULL THEN 'unknown encoding: ' || trim(charset)
         WHEN kind = 'utf-8' AND try(decode(body)) IS NULL THEN 'invalid utf-8 byte sequence'
         WHEN kind = 'windows-1252' AND regexp_matches(hex(body), '^(?:..)*?(?:81|8D|8F|90|9D)') THEN 'byte undefined in windows-1252'
    END AS decode_reason
  FROM c
), routed AS (
  SELECT url, status, charset, body, failure, message AS failure_message, fetchedAt, decode_error,
    CASE WHEN failure = 'timeout' THEN 'timeout'
         WHEN failure IS NOT NULL THEN 'error'
         WHEN status < 200 OR status >= 300 THEN 'error'
         WHEN decode_error IS NOT NULL THEN 'error'
         ELSE 'success' END AS outcome,
    CASE WHEN failure = 'timeout' THEN NULL
         WHEN failure IS NOT NULL THEN failure
         WHEN status < 200 OR status >= 300 THEN 'HTTPError'
         ELSE decode_error END AS errorType,
    CASE WHEN failure = 'timeout' THEN NULL
         WHEN failure IS NOT NULL THEN message
         WHEN status < 200 OR status >= 300 THEN CAST(status AS VARCHAR)
         ELSE decode_reason END AS message
  FROM d
), newest AS (
  SELECT * FROM (SELECT DISTINCT * FROM routed)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetchedAt DESC) = 1
)
SELECT url, errorType, lastVisited, 'stored' AS source FROM crawl_errors
UNION ALL
SELECT n.url, n.errorType, n.fetchedAt AS lastVisited, 'new' AS source
FROM newest n
WHERE n.outcome = 'error'
  AND NOT EXISTS (SELECT 1 FROM crawl_errors e WHERE e.url = n.url)
  AND NOT EXISTS (SELECT 1 FROM visited_pages v WHERE v.url = n.url)

-- Capture rows that break a rule (first rule only), plus extra copies of clean rows.
WITH checked AS (
  SELECT *, CASE
    WHEN status IS NULL AND failure IS NULL THEN 'no_outcome'
    WHEN status IS NOT NULL AND failure IS NOT NULL THEN 'two_outcomes'
    WHEN failure IS NOT NULL AND failure NOT IN ('timeout', 'URLError', 'InvalidURL', 'UnicodeEncodeError') THEN 'unknown_failure'
    WHEN failure IS NOT NULL AND body IS NOT NULL THEN 'body_without_response'
  END AS problem FROM capture_log
), copies AS (
  SELECT url, fetchedAt, count(*) AS n FROM checked WHERE problem IS NULL
  GROUP BY url, status, charset, body, failure, message, fetchedAt HAVING count(*) > 1
)
SELECT url, fetchedAt, problem FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT url, fetchedAt, 'duplicate_row' FROM copies, range(n - 1)

-- The new frontier of a seeding: each seed line stripped of outer white space, blank lines
-- dropped, one depth-0 row per distinct string with its root flag.
WITH lines AS (
  SELECT regexp_replace(value, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS url
  FROM seed_list
)
SELECT DISTINCT url, CAST(0 AS INTEGER) AS depth,
       regexp_matches(url, '(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?/?(?:;[^/?#]*)?(?:[?#].*)?\z') AS baseDomain
FROM lines
WHERE url <> ''

-- Polls, failures, sources and name changes per calendar day.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM link_polls),
ok AS (
  SELECT source, poll_id, observed_at, regexp_extract(href, '([^/]*)$', 1) AS version
  FROM p WHERE error IS NULL AND href IS NOT NULL),
w AS (
  SELECT *, coalesce(lag(version) OVER (PARTITION BY source ORDER BY observed_at, poll_id), '')
    AS previous
  FROM ok),
ch AS (
  SELECT CAST(observed_at AS DATE) AS day, count(*) AS n FROM w WHERE version <> previous
  GROUP BY ALL),
b AS (
  SELECT CAST(observed_at AS DATE) AS day, count(*) AS n_polls,
         count(*) FILTER (WHERE error IS NOT NULL OR href IS NULL) AS n_failed,
         count(DISTINCT source) AS n_sources
  FROM p GROUP BY ALL)
SELECT b.day, n_polls, n_failed, n_sources, coalesce(ch.n, 0) AS n_changes
FROM b LEFT JOIN ch ON ch.day = b.day

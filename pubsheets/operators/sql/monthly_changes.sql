-- Name changes per source and calendar month.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM link_polls),
ok AS (
  SELECT source, poll_id, observed_at, regexp_extract(href, '([^/]*)$', 1) AS version
  FROM p WHERE error IS NULL AND href IS NOT NULL),
w AS (
  SELECT *, coalesce(lag(version) OVER (PARTITION BY source ORDER BY observed_at, poll_id), '')
    AS previous
  FROM ok)
SELECT source, CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) AS changes
FROM w WHERE version <> previous GROUP BY ALL

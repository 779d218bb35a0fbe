-- Changes back to a name the source had already shown in an earlier run.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM link_polls),
ok AS (
  SELECT source, poll_id, observed_at, regexp_extract(href, '([^/]*)$', 1) AS version
  FROM p WHERE error IS NULL AND href IS NOT NULL),
w AS (
  SELECT *, coalesce(lag(version) OVER (PARTITION BY source ORDER BY observed_at, poll_id), '')
    AS previous
  FROM ok),
ch AS (
  SELECT *, row_number() OVER (PARTITION BY source, version ORDER BY observed_at, poll_id) AS k,
         min(observed_at) OVER (PARTITION BY source, version) AS earlier_seen
  FROM w WHERE version <> previous)
SELECT source, poll_id, observed_at, version, previous, earlier_seen FROM ch WHERE k > 1

-- Maximal runs of successful polls showing one version, per source.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM link_polls),
ok AS (
  SELECT source, poll_id, observed_at, regexp_extract(href, '([^/]*)$', 1) AS version
  FROM p WHERE error IS NULL AND href IS NOT NULL),
w AS (
  SELECT *, coalesce(lag(version) OVER (PARTITION BY source ORDER BY observed_at, poll_id), '')
    <> version AS is_change
  FROM ok),
r AS (
  SELECT *, sum(CASE WHEN is_change THEN 1 ELSE 0 END) OVER (
           PARTITION BY source ORDER BY observed_at, poll_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM w)
SELECT source, any_value(version) AS version,
       first(poll_id ORDER BY observed_at, poll_id) AS first_poll_id,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS n_polls
FROM r WHERE run_no > 0 GROUP BY source, run_no

-- Daily refresh runs replayed over the poll log with state carried from run to run.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM link_polls),
l AS (
  SELECT *, row_number() OVER (PARTITION BY source, CAST(observed_at AS DATE)
                               ORDER BY observed_at DESC, poll_id DESC) AS rn
  FROM p),
d AS (
  SELECT source, CAST(observed_at AS DATE) AS run_date,
         CASE WHEN error IS NULL AND href IS NOT NULL
              THEN regexp_extract(href, '([^/]*)$', 1) END AS version
  FROM l WHERE rn = 1),
s AS (
  SELECT *, coalesce(last_value(version IGNORE NULLS) OVER (
           PARTITION BY source ORDER BY run_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS previous
  FROM d)
SELECT run_date, source,
       CASE WHEN version IS NULL THEN 'failed' WHEN version = previous THEN 'unchanged'
            ELSE 'updated' END AS status,
       version, previous
FROM s

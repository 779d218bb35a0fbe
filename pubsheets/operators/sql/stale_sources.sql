-- Catalogue sources without a successful poll in the last 7 days of the log.
WITH e AS (SELECT max(observed_at) AS t FROM link_polls),
ok AS (
  SELECT source, max(observed_at) AS last_ok FROM link_polls
  WHERE error IS NULL AND href IS NOT NULL GROUP BY source)
SELECT s.source, ok.last_ok, (ok.last_ok IS NULL OR ok.last_ok < e.t - INTERVAL 7 DAY) AS stale
FROM list_sources s LEFT JOIN ok ON ok.source = s.source CROSS JOIN e

-- Whole seconds from a version's first successful sighting to its first landing.
WITH seen AS (
  SELECT source, regexp_extract(href, '([^/]*)$', 1) AS version, min(observed_at) AS first_seen
  FROM link_polls WHERE error IS NULL AND href IS NOT NULL GROUP BY ALL),
arr AS (SELECT source, version, min(landed_at) AS first_landed FROM landed_workbooks GROUP BY ALL)
SELECT source, version, first_seen, first_landed,
       CAST(trunc((epoch_us(first_landed) - epoch_us(first_seen)) / 1000000.0) AS BIGINT)
         AS lag_seconds
FROM seen JOIN arr USING (source, version)

-- Polls of sources missing from the catalogue.
SELECT source, count(DISTINCT poll_id) AS n_polls, min(observed_at) AS first_at,
       max(observed_at) AS last_at
FROM link_polls WHERE source NOT IN (SELECT source FROM list_sources)
GROUP BY source

-- Failed distinct polls per source and failure kind.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM link_polls)
SELECT source, coalesce(error, 'no_href') AS kind, count(*) AS n, max(observed_at) AS last_at
FROM p WHERE error IS NOT NULL OR href IS NULL
GROUP BY ALL

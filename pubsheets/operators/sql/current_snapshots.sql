-- Landed files that a stored state row points to.
SELECT source, path, version, landed_at, length FROM landed_workbooks
WHERE path IN (SELECT path FROM version_state WHERE path IS NOT NULL)

-- Stored state pointing at no landed file, or at one with another version name.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)
    ||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)
    ||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
    ||chr(8239)||chr(8287)||chr(12288) AS s),
st AS (SELECT source, path, trim(version, ws.s) AS stored FROM version_state, ws
       WHERE path IS NOT NULL)
SELECT st.source, st.path,
       CASE WHEN l.path IS NULL THEN 'missing_file' ELSE 'version_mismatch' END AS problem,
       st.stored, l.version AS landed
FROM st LEFT JOIN landed_workbooks l ON l.path = st.path
WHERE l.path IS NULL OR l.version <> st.stored

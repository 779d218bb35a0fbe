-- Versions under which one source landed different bytes.
SELECT source, version, count(*) AS n_files, count(DISTINCT md5(content)) AS n_contents
FROM landed_workbooks GROUP BY source, version HAVING count(DISTINCT md5(content)) > 1

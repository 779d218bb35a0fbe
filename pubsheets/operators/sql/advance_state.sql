-- Next state: updated sources take the new name and path, the rest stay as stored.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)
    ||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)
    ||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
    ||chr(8239)||chr(8287)||chr(12288) AS s),
p AS (SELECT DISTINCT seq, source, observed_at, url, status, html FROM listing_pages),
fl AS (
  SELECT seq, source, observed_at, url, href, href IS NOT NULL AS ok, regexp_extract(href, '[^/]*$') AS version
  FROM (SELECT seq, source, observed_at, url,
          CASE WHEN status = 200 AND html IS NOT NULL THEN list_filter(list_transform(regexp_extract_all(regexp_replace(regexp_replace(html, '(?s)<!--.*?(?:-->|$)', ' ', 'g'),
      '(?is)<script(?:[\t\n\x0B\f\r /][^>]*)?>.*?(?:</script[\t\n\x0B\f\r ]*>|$)|<style(?:[\t\n\x0B\f\r /][^>]*)?>.*?(?:</style[\t\n\x0B\f\r ]*>|$)', ' ', 'g'),
      '(?i)<a(?:>|[\t\n\x0B\f\r /](?:[^>"'']|"[^"]*"|''[^'']*'')*>)'),
      lambda t: replace(regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 1)
        || regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 2)
        || regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 3), '&amp;', '&')),
      lambda h: contains(h, '.xlsx'))[1] END AS href
        FROM p)),
lo AS (
  SELECT DISTINCT ON (source) source, seq, observed_at, url, ok, href, version FROM fl
  ORDER BY source, observed_at DESC NULLS LAST, seq DESC NULLS LAST),
ll AS (
  SELECT DISTINCT ON (source, version) source, version, path AS landed_path FROM landed_workbooks
  ORDER BY source, version, landed_at DESC NULLS LAST, path DESC NULLS LAST),
j AS (
  SELECT s.source, CAST(s.ordinal AS BIGINT) AS ordinal, coalesce(lo.ok, false) AS ok,
         lo.version AS seen, lo.href, lo.url AS page_url, coalesce(trim(st.version, ws.s), '') AS previous,
         st.path AS state_path, ll.landed_path
  FROM list_sources s
  LEFT JOIN lo ON lo.source = s.source
  LEFT JOIN version_state st ON st.source = s.source
  LEFT JOIN ll ON ll.source = s.source AND ll.version = lo.version
  CROSS JOIN ws),
r AS (
  SELECT *, CASE WHEN NOT ok THEN 'no_link'
                 WHEN seen = previous THEN 'unchanged'
                 WHEN landed_path IS NOT NULL THEN 'updated'
                 ELSE 'not_arrived' END AS status
  FROM j),
refresh AS (
  SELECT source, ordinal, CASE WHEN ok THEN seen END AS version, previous, status,
       CASE WHEN status = 'updated' THEN landed_path ELSE state_path END AS path,
       status IN ('updated', 'unchanged') AS success, status = 'updated' AS updated
  FROM r),
upd AS (SELECT source, version AS new_version, path AS new_path FROM refresh WHERE status = 'updated')
SELECT coalesce(st.source, upd.source) AS source,
       CASE WHEN upd.new_version IS NOT NULL THEN upd.new_version ELSE st.version END AS version,
       CASE WHEN upd.new_version IS NOT NULL THEN upd.new_path ELSE st.path END AS path,
       upd.new_version IS NOT NULL AS advanced
FROM version_state st FULL OUTER JOIN upd ON st.source = upd.source

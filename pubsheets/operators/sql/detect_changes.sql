-- Catalogue sources whose latest capture has a link: observed against stored name.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)
    ||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)
    ||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
    ||chr(8239)||chr(8287)||chr(12288) AS s),
p AS (SELECT DISTINCT seq, source, observed_at, status, html FROM listing_pages),
fl AS (
  SELECT seq, source, observed_at, href, href IS NOT NULL AS ok, regexp_extract(href, '[^/]*$') AS version
  FROM (SELECT seq, source, observed_at,
          CASE WHEN status = 200 AND html IS NOT NULL THEN list_filter(list_transform(regexp_extract_all(regexp_replace(regexp_replace(html, '(?s)<!--.*?(?:-->|$)', ' ', 'g'),
      '(?is)<script(?:[\t\n\x0B\f\r /][^>]*)?>.*?(?:</script[\t\n\x0B\f\r ]*>|$)|<style(?:[\t\n\x0B\f\r /][^>]*)?>.*?(?:</style[\t\n\x0B\f\r ]*>|$)', ' ', 'g'),
      '(?i)<a(?:>|[\t\n\x0B\f\r /](?:[^>"'']|"[^"]*"|''[^'']*'')*>)'),
      lambda t: replace(regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 1)
        || regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 2)
        || regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 3), '&amp;', '&')),
      lambda h: contains(h, '.xlsx'))[1] END AS href
        FROM p)),
lo AS (
  SELECT DISTINCT ON (source) source, seq, observed_at, ok, version FROM fl
  ORDER BY source, observed_at DESC NULLS LAST, seq DESC NULLS LAST),
j AS (
  SELECT s.source, lo.version, coalesce(trim(st.version, ws.s), '') AS previous
  FROM list_sources s
  JOIN lo ON lo.source = s.source
  LEFT JOIN version_state st ON st.source = s.source
  CROSS JOIN ws
  WHERE lo.ok)
SELECT source, version, previous, version <> previous AS changed FROM j

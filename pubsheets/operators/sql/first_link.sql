-- First workbook link of each distinct capture: the first <a> start tag outside
-- comments, script and style whose decoded href contains '.xlsx' (case-sensitive).
WITH p AS (SELECT DISTINCT seq, source, observed_at, status, html FROM listing_pages),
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
        FROM p))
SELECT seq, source, observed_at, ok, href, version FROM fl

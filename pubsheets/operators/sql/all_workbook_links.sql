-- Every workbook link of each usable distinct capture, numbered in page order.
WITH p AS (SELECT DISTINCT seq, source, status, html FROM listing_pages
           WHERE status = 200 AND html IS NOT NULL),
l AS (SELECT seq, source, list_filter(list_transform(regexp_extract_all(regexp_replace(regexp_replace(html, '(?s)<!--.*?(?:-->|$)', ' ', 'g'),
      '(?is)<script(?:[\t\n\x0B\f\r /][^>]*)?>.*?(?:</script[\t\n\x0B\f\r ]*>|$)|<style(?:[\t\n\x0B\f\r /][^>]*)?>.*?(?:</style[\t\n\x0B\f\r ]*>|$)', ' ', 'g'),
      '(?i)<a(?:>|[\t\n\x0B\f\r /](?:[^>"'']|"[^"]*"|''[^'']*'')*>)'),
      lambda t: replace(regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 1)
        || regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 2)
        || regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 3), '&amp;', '&')),
      lambda h: contains(h, '.xlsx')) AS links FROM p),
x AS (SELECT seq, source, unnest(links) AS href, generate_subscripts(links, 1) AS i FROM l)
SELECT seq, CAST(i AS INTEGER) AS position, source, href, regexp_extract(href, '[^/]*$') AS version
FROM x

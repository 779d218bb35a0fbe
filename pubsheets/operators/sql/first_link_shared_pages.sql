-- The link rules on generic pages with the substring 'e' instead of '.xlsx'.
WITH l AS (SELECT page_id, list_filter(list_transform(regexp_extract_all(regexp_replace(regexp_replace(html, '(?s)<!--.*?(?:-->|$)', ' ', 'g'),
      '(?is)<script(?:[\t\n\x0B\f\r /][^>]*)?>.*?(?:</script[\t\n\x0B\f\r ]*>|$)|<style(?:[\t\n\x0B\f\r /][^>]*)?>.*?(?:</style[\t\n\x0B\f\r ]*>|$)', ' ', 'g'),
      '(?i)<a(?:>|[\t\n\x0B\f\r /](?:[^>"'']|"[^"]*"|''[^'']*'')*>)'),
      lambda t: replace(regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 1)
        || regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 2)
        || regexp_extract(t, '(?i)[\t\n\x0B\f\r "''/]href[\t\n\x0B\f\r ]*=[\t\n\x0B\f\r ]*(?:"([^"]*)"|''([^'']*)''|([^\t\n\x0B\f\r "''>]+))', 3), '&amp;', '&')),
      lambda h: contains(h, 'e'))[1] AS href
           FROM pages WHERE html IS NOT NULL)
SELECT page_id, href, regexp_extract(href, '[^/]*$') AS version FROM l WHERE href IS NOT NULL

-- File name after the last '/' of every distinct poll's link.
SELECT DISTINCT poll_id, source, href, regexp_extract(href, '([^/]*)$', 1) AS version
FROM link_polls WHERE href IS NOT NULL

-- The abroad ingredients dataset from decoded archive rows: header at row 1, first
-- column per normalised header, no rows for colliding or unmatched headers, NA
-- tokens and error cells as NULL, all-NULL rows dropped, then trimmed. Repeated
-- body rows stay.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)
    ||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)
    ||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
    ||chr(8239)||chr(8287)||chr(12288) AS s),
na(t) AS (SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])),
spec(header, col_name) AS (VALUES
  ('ETKİN MADDE ADI', 'etkin_madde'),
  ('HASTALIK/TANI', 'hastalik_tani'),
  ('KISITLAMA', 'kisitlama')),
rows AS (
  SELECT * FROM sheet_rows
  WHERE error IS NULL AND sheet = 'YD-ETKIN MADDE LISTESI'
    AND regexp_extract(path, '([^/]*)$', 1) = 'yurtdisi_etkin_madde_listesi.xlsx'),
hc AS (
  SELECT r.path, t.i - 1 AS col, r.cells[t.i].text AS raw, upper(trim(r.cells[t.i].text, ws.s)) AS name
  FROM rows r CROSS JOIN ws CROSS JOIN LATERAL range(1, len(r.cells) + 1) t(i)
  WHERE r.row_index = 1 AND r.cells[t.i] IS NOT NULL),
pos AS (
  SELECT h.path, spec.col_name, min(hc.col) AS pos, count(DISTINCT hc.raw) AS n_raw
  FROM (SELECT DISTINCT path FROM hc) h CROSS JOIN spec
  LEFT JOIN hc ON hc.path = h.path AND hc.name = spec.header
  GROUP BY ALL),
files AS (
  SELECT path,
    min(pos) FILTER (WHERE col_name = 'etkin_madde') AS p_etkin_madde,
    min(pos) FILTER (WHERE col_name = 'hastalik_tani') AS p_hastalik_tani,
    min(pos) FILTER (WHERE col_name = 'kisitlama') AS p_kisitlama
  FROM pos GROUP BY path HAVING max(n_raw) <= 1 AND count(pos) > 0),
vals AS (
  SELECT r.path, r.row_index,
    CASE WHEN f.p_etkin_madde IS NULL OR r.cells[f.p_etkin_madde + 1] IS NULL OR r.cells[f.p_etkin_madde + 1].kind = 'error'
              OR (r.cells[f.p_etkin_madde + 1].kind = 'string' AND r.cells[f.p_etkin_madde + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_etkin_madde + 1].kind = 'float' AND r.cells[f.p_etkin_madde + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_etkin_madde + 1].text, length(r.cells[f.p_etkin_madde + 1].text) - 2)
         ELSE r.cells[f.p_etkin_madde + 1].text END AS etkin_madde,
    CASE WHEN f.p_hastalik_tani IS NULL OR r.cells[f.p_hastalik_tani + 1] IS NULL OR r.cells[f.p_hastalik_tani + 1].kind = 'error'
              OR (r.cells[f.p_hastalik_tani + 1].kind = 'string' AND r.cells[f.p_hastalik_tani + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_hastalik_tani + 1].kind = 'float' AND r.cells[f.p_hastalik_tani + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_hastalik_tani + 1].text, length(r.cells[f.p_hastalik_tani + 1].text) - 2)
         ELSE r.cells[f.p_hastalik_tani + 1].text END AS hastalik_tani,
    CASE WHEN f.p_kisitlama IS NULL OR r.cells[f.p_kisitlama + 1] IS NULL OR r.cells[f.p_kisitlama + 1].kind = 'error'
              OR (r.cells[f.p_kisitlama + 1].kind = 'string' AND r.cells[f.p_kisitlama + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_kisitlama + 1].kind = 'float' AND r.cells[f.p_kisitlama + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_kisitlama + 1].text, length(r.cells[f.p_kisitlama + 1].text) - 2)
         ELSE r.cells[f.p_kisitlama + 1].text END AS kisitlama
  FROM rows r JOIN files f ON f.path = r.path
  WHERE r.row_index > 1)
SELECT path, row_index, trim(etkin_madde, ws.s) AS etkin_madde, trim(hastalik_tani, ws.s) AS hastalik_tani, trim(kisitlama, ws.s) AS kisitlama
FROM vals CROSS JOIN ws
WHERE coalesce(etkin_madde, hastalik_tani, kisitlama) IS NOT NULL

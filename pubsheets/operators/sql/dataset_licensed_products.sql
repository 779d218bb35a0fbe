-- The licensed products dataset from decoded archive rows: header at row 5, first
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
  ('BARKOD', 'barkod'),
  ('ÜRÜN ADI', 'urun_adi'),
  ('ETKİN MADDE', 'etkin_madde'),
  ('ATC KODU', 'atc_kodu'),
  ('RUHSAT SAHİBİ FİRMA', 'ruhsat_sahibi_firma'),
  ('RUHSAT NUMARASI', 'ruhsat_no'),
  ('RUHSAT TARİHİ', 'ruhsat_tarihi')),
rows AS (
  SELECT * FROM sheet_rows
  WHERE error IS NULL AND sheet = 'RUHSATLI ÜRÜNLER LİSTESİ'
    AND regexp_extract(path, '([^/]*)$', 1) = 'ruhsatli_ilaclar_listesi.xlsx'),
hc AS (
  SELECT r.path, t.i - 1 AS col, r.cells[t.i].text AS raw, upper(trim(r.cells[t.i].text, ws.s)) AS name
  FROM rows r CROSS JOIN ws CROSS JOIN LATERAL range(1, len(r.cells) + 1) t(i)
  WHERE r.row_index = 5 AND r.cells[t.i] IS NOT NULL),
pos AS (
  SELECT h.path, spec.col_name, min(hc.col) AS pos, count(DISTINCT hc.raw) AS n_raw
  FROM (SELECT DISTINCT path FROM hc) h CROSS JOIN spec
  LEFT JOIN hc ON hc.path = h.path AND hc.name = spec.header
  GROUP BY ALL),
files AS (
  SELECT path,
    min(pos) FILTER (WHERE col_name = 'barkod') AS p_barkod,
    min(pos) FILTER (WHERE col_name = 'urun_adi') AS p_urun_adi,
    min(pos) FILTER (WHERE col_name = 'etkin_madde') AS p_etkin_madde,
    min(pos) FILTER (WHERE col_name = 'atc_kodu') AS p_atc_kodu,
    min(pos) FILTER (WHERE col_name = 'ruhsat_sahibi_firma') AS p_ruhsat_sahibi_firma,
    min(pos) FILTER (WHERE col_name = 'ruhsat_no') AS p_ruhsat_no,
    min(pos) FILTER (WHERE col_name = 'ruhsat_tarihi') AS p_ruhsat_tarihi
  FROM pos GROUP BY path HAVING max(n_raw) <= 1 AND count(pos) > 0),
vals AS (
  SELECT r.path, r.row_index,
    CASE WHEN f.p_barkod IS NULL OR r.cells[f.p_barkod + 1] IS NULL OR r.cells[f.p_barkod + 1].kind = 'error'
              OR (r.cells[f.p_barkod + 1].kind = 'string' AND r.cells[f.p_barkod + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_barkod + 1].kind = 'float' AND r.cells[f.p_barkod + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_barkod + 1].text, length(r.cells[f.p_barkod + 1].text) - 2)
         ELSE r.cells[f.p_barkod + 1].text END AS barkod,
    CASE WHEN f.p_urun_adi IS NULL OR r.cells[f.p_urun_adi + 1] IS NULL OR r.cells[f.p_urun_adi + 1].kind = 'error'
              OR (r.cells[f.p_urun_adi + 1].kind = 'string' AND r.cells[f.p_urun_adi + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_urun_adi + 1].kind = 'float' AND r.cells[f.p_urun_adi + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_urun_adi + 1].text, length(r.cells[f.p_urun_adi + 1].text) - 2)
         ELSE r.cells[f.p_urun_adi + 1].text END AS urun_adi,
    CASE WHEN f.p_etkin_madde IS NULL OR r.cells[f.p_etkin_madde + 1] IS NULL OR r.cells[f.p_etkin_madde + 1].kind = 'error'
              OR (r.cells[f.p_etkin_madde + 1].kind = 'string' AND r.cells[f.p_etkin_madde + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_etkin_madde + 1].kind = 'float' AND r.cells[f.p_etkin_madde + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_etkin_madde + 1].text, length(r.cells[f.p_etkin_madde + 1].text) - 2)
         ELSE r.cells[f.p_etkin_madde + 1].text END AS etkin_madde,
    CASE WHEN f.p_atc_kodu IS NULL OR r.cells[f.p_atc_kodu + 1] IS NULL OR r.cells[f.p_atc_kodu + 1].kind = 'error'
              OR (r.cells[f.p_atc_kodu + 1].kind = 'string' AND r.cells[f.p_atc_kodu + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_atc_kodu + 1].kind = 'float' AND r.cells[f.p_atc_kodu + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_atc_kodu + 1].text, length(r.cells[f.p_atc_kodu + 1].text) - 2)
         ELSE r.cells[f.p_atc_kodu + 1].text END AS atc_kodu,
    CASE WHEN f.p_ruhsat_sahibi_firma IS NULL OR r.cells[f.p_ruhsat_sahibi_firma + 1] IS NULL OR r.cells[f.p_ruhsat_sahibi_firma + 1].kind = 'error'
              OR (r.cells[f.p_ruhsat_sahibi_firma + 1].kind = 'string' AND r.cells[f.p_ruhsat_sahibi_firma + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_ruhsat_sahibi_firma + 1].kind = 'float' AND r.cells[f.p_ruhsat_sahibi_firma + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_ruhsat_sahibi_firma + 1].text, length(r.cells[f.p_ruhsat_sahibi_firma + 1].text) - 2)
         ELSE r.cells[f.p_ruhsat_sahibi_firma + 1].text END AS ruhsat_sahibi_firma,
    CASE WHEN f.p_ruhsat_no IS NULL OR r.cells[f.p_ruhsat_no + 1] IS NULL OR r.cells[f.p_ruhsat_no + 1].kind = 'error'
              OR (r.cells[f.p_ruhsat_no + 1].kind = 'string' AND r.cells[f.p_ruhsat_no + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_ruhsat_no + 1].kind = 'float' AND r.cells[f.p_ruhsat_no + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_ruhsat_no + 1].text, length(r.cells[f.p_ruhsat_no + 1].text) - 2)
         ELSE r.cells[f.p_ruhsat_no + 1].text END AS ruhsat_no,
    CASE WHEN f.p_ruhsat_tarihi IS NULL OR r.cells[f.p_ruhsat_tarihi + 1] IS NULL OR r.cells[f.p_ruhsat_tarihi + 1].kind = 'error'
              OR (r.cells[f.p_ruhsat_tarihi + 1].kind = 'string' AND r.cells[f.p_ruhsat_tarihi + 1].text IN (SELECT t FROM na)) THEN NULL
         WHEN r.cells[f.p_ruhsat_tarihi + 1].kind = 'float' AND r.cells[f.p_ruhsat_tarihi + 1].text LIKE '%.0'
           THEN left(r.cells[f.p_ruhsat_tarihi + 1].text, length(r.cells[f.p_ruhsat_tarihi + 1].text) - 2)
         ELSE r.cells[f.p_ruhsat_tarihi + 1].text END AS ruhsat_tarihi
  FROM rows r JOIN files f ON f.path = r.path
  WHERE r.row_index > 5)
SELECT path, row_index, trim(barkod, ws.s) AS barkod, trim(urun_adi, ws.s) AS urun_adi, trim(etkin_madde, ws.s) AS etkin_madde, trim(atc_kodu, ws.s) AS atc_kodu, trim(ruhsat_sahibi_firma, ws.s) AS ruhsat_sahibi_firma, trim(ruhsat_no, ws.s) AS ruhsat_no, trim(ruhsat_tarihi, ws.s) AS ruhsat_tarihi
FROM vals CROSS JOIN ws
WHERE coalesce(barkod, urun_adi, etkin_madde, atc_kodu, ruhsat_sahibi_firma, ruhsat_no, ruhsat_tarihi) IS NOT NULL

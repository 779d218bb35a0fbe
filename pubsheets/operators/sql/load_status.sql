-- Per (dataset, archived file): load status from marker rows and header bindings,
-- missing spec headers and the number of kept rows (both only when it loads).
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)
    ||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)
    ||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
    ||chr(8239)||chr(8287)||chr(12288) AS s),
na(t) AS (SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])),
preset(dataset, workbook, sheet, header_row) AS (VALUES
  ('prices', 'ilac_fiyat_listesi.xlsx', 'REFERANS BAZLI İLAÇ LİSTESİ', 1),
  ('licensed_products', 'ruhsatli_ilaclar_listesi.xlsx', 'RUHSATLI ÜRÜNLER LİSTESİ', 5),
  ('active_ingredients', 'etkin_madde_listesi.xlsx', 'Sheet1', 5),
  ('active_erecete', 'skrs_erecete_listesi.xlsx', 'AKTİF ÜRÜNLER LİSTESİ', 2),
  ('inactive_erecete', 'skrs_erecete_listesi.xlsx', 'PASİF ÜRÜNLER LİSTESİ', 2),
  ('abroad_ingredients', 'yurtdisi_etkin_madde_listesi.xlsx', 'YD-ETKIN MADDE LISTESI', 1)),
spec(dataset, header, col_name, forced, ord) AS (VALUES
  ('prices', 'İLAÇ ADI', 'ilac_adi', TRUE, 0),
  ('prices', 'FİRMA ADI', 'firma_adi', TRUE, 1),
  ('prices', 'GERÇEK KAYNAK FİYAT', 'gercek_kaynak_fiyat', TRUE, 2),
  ('licensed_products', 'BARKOD', 'barkod', TRUE, 0),
  ('licensed_products', 'ÜRÜN ADI', 'urun_adi', FALSE, 1),
  ('licensed_products', 'ETKİN MADDE', 'etkin_madde', FALSE, 2),
  ('licensed_products', 'ATC KODU', 'atc_kodu', FALSE, 3),
  ('licensed_products', 'RUHSAT SAHİBİ FİRMA', 'ruhsat_sahibi_firma', FALSE, 4),
  ('licensed_products', 'RUHSAT NUMARASI', 'ruhsat_no', TRUE, 5),
  ('licensed_products', 'RUHSAT TARİHİ', 'ruhsat_tarihi', FALSE, 6),
  ('active_ingredients', 'ETKİN MADDE', 'etkin_madde_adi', FALSE, 0),
  ('active_ingredients', 'KODU', 'basvuru_dosyasi_sayisi', FALSE, 1),
  ('active_erecete', 'İLAÇ ADI', 'urun_adi', FALSE, 0),
  ('active_erecete', 'BARKOD', 'barkod', TRUE, 1),
  ('active_erecete', 'ATC KODU', 'atc_kodu', FALSE, 2),
  ('active_erecete', 'ATC ADI', 'atc_adi', FALSE, 3),
  ('active_erecete', 'FİRMA ADI', 'firma_adi', FALSE, 4),
  ('active_erecete', 'REÇETE TÜRÜ', 'recete_turu', FALSE, 5),
  ('inactive_erecete', 'İLAÇ ADI', 'urun_adi', FALSE, 0),
  ('inactive_erecete', 'BARKOD', 'barkod', TRUE, 1),
  ('inactive_erecete', 'ATC KODU', 'atc_kodu', FALSE, 2),
  ('inactive_erecete', 'ATC ADI', 'atc_adi', FALSE, 3),
  ('inactive_erecete', 'FİRMA ADI', 'firma_adi', FALSE, 4),
  ('inactive_erecete', 'REÇETE TÜRÜ', 'recete_turu', FALSE, 5),
  ('abroad_ingredients', 'ETKİN MADDE ADI', 'etkin_madde', FALSE, 0),
  ('abroad_ingredients', 'HASTALIK/TANI', 'hastalik_tani', FALSE, 1),
  ('abroad_ingredients', 'KISITLAMA', 'kisitlama', FALSE, 2)),
marks AS (SELECT DISTINCT path, sheet, error FROM sheet_rows WHERE error IS NOT NULL),
rows AS (
  SELECT p.dataset, p.sheet AS p_sheet, p.header_row, r.path, r.row_index, r.cells
  FROM sheet_rows r JOIN preset p
    ON regexp_extract(r.path, '([^/]*)$', 1) = p.workbook AND r.sheet = p.sheet
  WHERE r.error IS NULL),
hc AS (
  SELECT r.dataset, r.path, t.i - 1 AS col, r.cells[t.i].text AS raw,
         upper(trim(r.cells[t.i].text, ws.s)) AS name
  FROM rows r CROSS JOIN ws CROSS JOIN LATERAL range(1, len(r.cells) + 1) t(i)
  WHERE r.row_index = r.header_row AND r.cells[t.i] IS NOT NULL),
hdr AS (SELECT DISTINCT dataset, p_sheet, path FROM rows WHERE row_index = header_row),
pos AS (
  SELECT f.dataset, f.path, spec.col_name, spec.forced, spec.header, spec.ord,
         min(hc.col) AS pos,
         count(DISTINCT hc.raw) AS n_raw
  FROM hdr f JOIN spec ON spec.dataset = f.dataset
  LEFT JOIN hc ON hc.dataset = f.dataset AND hc.path = f.path AND hc.name = spec.header
  GROUP BY ALL),
files AS (
  SELECT pos.dataset, pos.path FROM pos JOIN hdr USING (dataset, path)
  WHERE NOT EXISTS (SELECT 1 FROM marks m WHERE m.path = pos.path
                    AND (m.error = 'corrupt_file'
                         OR (m.sheet = hdr.p_sheet AND m.error IN ('missing_sheet', 'empty_sheet'))))
  GROUP BY ALL HAVING max(n_raw) <= 1 AND count(pos) > 0),
body AS (
  SELECT r.dataset, r.path, r.row_index, r.cells, row_number() OVER () AS rid
  FROM rows r JOIN files f ON f.dataset = r.dataset AND f.path = r.path
  WHERE r.row_index > r.header_row),
long AS (
  SELECT b.rid, b.dataset, b.path, b.row_index, pos.col_name, pos.forced, x.c.kind AS kind,
    CASE WHEN x.c IS NULL OR x.c.kind = 'error'
              OR (x.c.kind = 'string' AND x.c.text IN (SELECT t FROM na)) THEN NULL
         WHEN x.c.kind = 'float' AND x.c.text LIKE '%.0' THEN left(x.c.text, length(x.c.text) - 2)
         ELSE x.c.text END AS v
  FROM body b JOIN pos ON pos.dataset = b.dataset AND pos.path = b.path,
       LATERAL (SELECT CASE WHEN pos.pos IS NULL THEN NULL ELSE b.cells[pos.pos + 1] END AS c) x),
kept AS (SELECT rid FROM long GROUP BY rid HAVING count(v) > 0),
pf AS (
  SELECT DISTINCT p.dataset, p.sheet AS p_sheet, p.header_row, r.path
  FROM sheet_rows r JOIN preset p ON regexp_extract(r.path, '([^/]*)$', 1) = p.workbook),
flags AS (
  SELECT pf.dataset, pf.path,
    coalesce(bool_or(r.error = 'corrupt_file'), false) AS corrupt,
    coalesce(bool_or(r.sheet = pf.p_sheet AND r.error = 'missing_sheet'), false) AS missing_marker,
    coalesce(bool_or(r.sheet = pf.p_sheet AND coalesce(r.error <> 'missing_sheet', true)), false)
      AS has_sheet,
    coalesce(bool_or(r.sheet = pf.p_sheet AND r.error = 'empty_sheet'), false) AS empty,
    coalesce(bool_or(r.sheet = pf.p_sheet AND r.error IS NULL AND r.row_index = pf.header_row), false)
      AS has_header
  FROM pf JOIN sheet_rows r ON r.path = pf.path
  GROUP BY pf.dataset, pf.path),
bind AS (
  SELECT dataset, path, max(n_raw) > 1 AS collision, count(pos) > 0 AS has_match,
         coalesce(list(header ORDER BY ord) FILTER (WHERE pos IS NULL), []::VARCHAR[]) AS missing
  FROM pos GROUP BY dataset, path),
counts AS (
  SELECT l.dataset, l.path, count(DISTINCT l.rid) AS n
  FROM long l WHERE l.rid IN (SELECT rid FROM kept) GROUP BY l.dataset, l.path),
st AS (
  SELECT f.dataset, f.path, b.missing, c.n,
    CASE WHEN f.corrupt THEN 'error'
         WHEN f.missing_marker OR NOT f.has_sheet THEN 'missing_sheet'
         WHEN f.empty OR NOT f.has_header THEN 'no_columns'
         WHEN coalesce(b.collision, false) THEN 'error'
         WHEN NOT coalesce(b.has_match, false) THEN 'no_columns'
         ELSE 'ok' END AS status
  FROM flags f
  LEFT JOIN bind b ON b.dataset = f.dataset AND b.path = f.path
  LEFT JOIN counts c ON c.dataset = f.dataset AND c.path = f.path)
SELECT dataset, path, status, status = 'ok' AS success,
       CASE WHEN status = 'ok' THEN missing END AS missing_columns,
       CASE WHEN status = 'ok' THEN CAST(coalesce(n, 0) AS BIGINT) END AS row_count
FROM st

-- Body rows of loading files whose mapped values are all missing before trimming.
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
spec(dataset, header, col_name, forced) AS (VALUES
  ('prices', 'İLAÇ ADI', 'ilac_adi', TRUE),
  ('prices', 'FİRMA ADI', 'firma_adi', TRUE),
  ('prices', 'GERÇEK KAYNAK FİYAT', 'gercek_kaynak_fiyat', TRUE),
  ('licensed_products', 'BARKOD', 'barkod', TRUE),
  ('licensed_products', 'ÜRÜN ADI', 'urun_adi', FALSE),
  ('licensed_products', 'ETKİN MADDE', 'etkin_madde', FALSE),
  ('licensed_products', 'ATC KODU', 'atc_kodu', FALSE),
  ('licensed_products', 'RUHSAT SAHİBİ FİRMA', 'ruhsat_sahibi_firma', FALSE),
  ('licensed_products', 'RUHSAT NUMARASI', 'ruhsat_no', TRUE),
  ('licensed_products', 'RUHSAT TARİHİ', 'ruhsat_tarihi', FALSE),
  ('active_ingredients', 'ETKİN MADDE', 'etkin_madde_adi', FALSE),
  ('active_ingredients', 'KODU', 'basvuru_dosyasi_sayisi', FALSE),
  ('active_erecete', 'İLAÇ ADI', 'urun_adi', FALSE),
  ('active_erecete', 'BARKOD', 'barkod', TRUE),
  ('active_erecete', 'ATC KODU', 'atc_kodu', FALSE),
  ('active_erecete', 'ATC ADI', 'atc_adi', FALSE),
  ('active_erecete', 'FİRMA ADI', 'firma_adi', FALSE),
  ('active_erecete', 'REÇETE TÜRÜ', 'recete_turu', FALSE),
  ('inactive_erecete', 'İLAÇ ADI', 'urun_adi', FALSE),
  ('inactive_erecete', 'BARKOD', 'barkod', TRUE),
  ('inactive_erecete', 'ATC KODU', 'atc_kodu', FALSE),
  ('inactive_erecete', 'ATC ADI', 'atc_adi', FALSE),
  ('inactive_erecete', 'FİRMA ADI', 'firma_adi', FALSE),
  ('inactive_erecete', 'REÇETE TÜRÜ', 'recete_turu', FALSE),
  ('abroad_ingredients', 'ETKİN MADDE ADI', 'etkin_madde', FALSE),
  ('abroad_ingredients', 'HASTALIK/TANI', 'hastalik_tani', FALSE),
  ('abroad_ingredients', 'KISITLAMA', 'kisitlama', FALSE)),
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
  SELECT f.dataset, f.path, spec.col_name, spec.forced, min(hc.col) AS pos,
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
kept AS (SELECT rid FROM long GROUP BY rid HAVING count(v) > 0)
SELECT DISTINCT ON (rid) dataset, path, row_index
FROM long WHERE rid NOT IN (SELECT rid FROM kept)

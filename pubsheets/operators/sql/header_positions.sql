-- Per preset file with its header row: each spec column's first matching position and
-- whether differently written header cells collide on it.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)
    ||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)
    ||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
    ||chr(8239)||chr(8287)||chr(12288) AS s),
preset(dataset, workbook, sheet, header_row) AS (VALUES
  ('prices', 'ilac_fiyat_listesi.xlsx', 'REFERANS BAZLI İLAÇ LİSTESİ', 1),
  ('licensed_products', 'ruhsatli_ilaclar_listesi.xlsx', 'RUHSATLI ÜRÜNLER LİSTESİ', 5),
  ('active_ingredients', 'etkin_madde_listesi.xlsx', 'Sheet1', 5),
  ('active_erecete', 'skrs_erecete_listesi.xlsx', 'AKTİF ÜRÜNLER LİSTESİ', 2),
  ('inactive_erecete', 'skrs_erecete_listesi.xlsx', 'PASİF ÜRÜNLER LİSTESİ', 2),
  ('abroad_ingredients', 'yurtdisi_etkin_madde_listesi.xlsx', 'YD-ETKIN MADDE LISTESI', 1)),
spec(dataset, header, col_name, ord) AS (VALUES
  ('prices', 'İLAÇ ADI', 'ilac_adi', 0),
  ('prices', 'FİRMA ADI', 'firma_adi', 1),
  ('prices', 'GERÇEK KAYNAK FİYAT', 'gercek_kaynak_fiyat', 2),
  ('licensed_products', 'BARKOD', 'barkod', 0),
  ('licensed_products', 'ÜRÜN ADI', 'urun_adi', 1),
  ('licensed_products', 'ETKİN MADDE', 'etkin_madde', 2),
  ('licensed_products', 'ATC KODU', 'atc_kodu', 3),
  ('licensed_products', 'RUHSAT SAHİBİ FİRMA', 'ruhsat_sahibi_firma', 4),
  ('licensed_products', 'RUHSAT NUMARASI', 'ruhsat_no', 5),
  ('licensed_products', 'RUHSAT TARİHİ', 'ruhsat_tarihi', 6),
  ('active_ingredients', 'ETKİN MADDE', 'etkin_madde_adi', 0),
  ('active_ingredients', 'KODU', 'basvuru_dosyasi_sayisi', 1),
  ('active_erecete', 'İLAÇ ADI', 'urun_adi', 0),
  ('active_erecete', 'BARKOD', 'barkod', 1),
  ('active_erecete', 'ATC KODU', 'atc_kodu', 2),
  ('active_erecete', 'ATC ADI', 'atc_adi', 3),
  ('active_erecete', 'FİRMA ADI', 'firma_adi', 4),
  ('active_erecete', 'REÇETE TÜRÜ', 'recete_turu', 5),
  ('inactive_erecete', 'İLAÇ ADI', 'urun_adi', 0),
  ('inactive_erecete', 'BARKOD', 'barkod', 1),
  ('inactive_erecete', 'ATC KODU', 'atc_kodu', 2),
  ('inactive_erecete', 'ATC ADI', 'atc_adi', 3),
  ('inactive_erecete', 'FİRMA ADI', 'firma_adi', 4),
  ('inactive_erecete', 'REÇETE TÜRÜ', 'recete_turu', 5),
  ('abroad_ingredients', 'ETKİN MADDE ADI', 'etkin_madde', 0),
  ('abroad_ingredients', 'HASTALIK/TANI', 'hastalik_tani', 1),
  ('abroad_ingredients', 'KISITLAMA', 'kisitlama', 2)),
h AS (
  SELECT p.dataset, r.path, r.sheet, r.cells, p.header_row
  FROM sheet_rows r JOIN preset p
    ON regexp_extract(r.path, '([^/]*)$', 1) = p.workbook AND r.sheet = p.sheet
   AND r.row_index = p.header_row
  WHERE r.error IS NULL),
c AS (
  SELECT h.dataset, h.path, h.sheet, t.i - 1 AS col, h.cells[t.i].text AS raw,
         upper(trim(h.cells[t.i].text, ws.s)) AS name,
         list_position(list_transform(h.cells, lambda x: x.text), h.cells[t.i].text) = t.i AS first
  FROM h CROSS JOIN ws CROSS JOIN LATERAL range(1, len(h.cells) + 1) t(i)
  WHERE h.cells[t.i] IS NOT NULL),
f AS (SELECT DISTINCT dataset, path FROM h)
SELECT f.dataset, f.path, spec.col_name AS "column", CAST(min(c.col) AS INTEGER) AS position,
       count(DISTINCT c.raw) > 1 AS collision
FROM f JOIN spec ON spec.dataset = f.dataset
LEFT JOIN c ON c.dataset = f.dataset AND c.path = f.path AND c.name = spec.header
GROUP BY f.dataset, f.path, spec.col_name

-- Body cells of the preset sheets paired with the raw header text of their column.
WITH preset(dataset, workbook, sheet, header_row) AS (VALUES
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
b AS (
  SELECT p.dataset, r.path, r.sheet, r.row_index, r.cells
  FROM sheet_rows r JOIN preset p
    ON regexp_extract(r.path, '([^/]*)$', 1) = p.workbook AND r.sheet = p.sheet
   AND r.row_index > p.header_row
  WHERE r.error IS NULL)
SELECT b.path, b.sheet, b.row_index, CAST(t.i - 1 AS INTEGER) AS col, h.cells[t.i].text AS header,
       b.cells[t.i].kind AS kind, b.cells[t.i].text AS text
FROM b JOIN h ON h.dataset = b.dataset AND h.path = b.path
CROSS JOIN LATERAL range(1, len(b.cells) + 1) t(i)
WHERE b.cells[t.i] IS NOT NULL

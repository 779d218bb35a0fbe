-- Each preset matched to the current snapshot files it reads; none = skipped.
WITH p(dataset, workbook) AS (VALUES
  ('prices', 'ilac_fiyat_listesi.xlsx'),
  ('licensed_products', 'ruhsatli_ilaclar_listesi.xlsx'),
  ('active_ingredients', 'etkin_madde_listesi.xlsx'),
  ('active_erecete', 'skrs_erecete_listesi.xlsx'),
  ('inactive_erecete', 'skrs_erecete_listesi.xlsx'),
  ('abroad_ingredients', 'yurtdisi_etkin_madde_listesi.xlsx')),
cur AS (SELECT path, length FROM landed_workbooks
        WHERE path IN (SELECT path FROM version_state WHERE path IS NOT NULL)),
m AS (SELECT p.dataset, cur.path, cur.length, false AS skipped
      FROM p JOIN cur ON regexp_extract(cur.path, '([^/]*)$', 1) = p.workbook)
SELECT * FROM m
UNION ALL
SELECT dataset, NULL, NULL, true FROM p WHERE dataset NOT IN (SELECT dataset FROM m)

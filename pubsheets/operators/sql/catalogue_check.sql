-- Catalogue problems: no page URL, unknown workbook, page URL shared by sources.
SELECT source, 'no_page_url' AS problem FROM list_sources WHERE page_url IS NULL
UNION ALL
SELECT source, 'unknown_workbook' FROM list_sources
WHERE snapshot_name NOT IN ('ilac_fiyat_listesi.xlsx', 'ruhsatli_ilaclar_listesi.xlsx',
  'etkin_madde_listesi.xlsx', 'skrs_erecete_listesi.xlsx', 'yurtdisi_etkin_madde_listesi.xlsx')
UNION ALL
SELECT source, 'shared_page_url' FROM list_sources
WHERE page_url IN (SELECT page_url FROM list_sources WHERE page_url IS NOT NULL
                   GROUP BY page_url HAVING count(*) > 1)

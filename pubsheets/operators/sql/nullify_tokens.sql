-- Present cells that read as missing: error cells and exact missing-value tokens.
WITH c AS (
  SELECT path, sheet, row_index, generate_subscripts(cells, 1) - 1 AS col, unnest(cells) AS cell
  FROM sheet_rows WHERE error IS NULL AND cells IS NOT NULL)
SELECT path, sheet, row_index, CAST(col AS INTEGER) AS col, cell.kind AS kind, cell.text AS text
FROM c
WHERE cell.kind = 'error'
   OR (cell.kind = 'string' AND cell.text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
       '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN',
       'None', 'n/a', 'nan', 'null'))

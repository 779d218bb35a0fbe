-- Per decoded (file, sheet): rows, row index range, widest row, marker error.
SELECT path, sheet,
       count(*) FILTER (WHERE error IS NULL) AS n_rows,
       min(row_index) FILTER (WHERE error IS NULL) AS min_row_index,
       max(row_index) FILTER (WHERE error IS NULL) AS max_row_index,
       CAST(max(len(cells)) FILTER (WHERE error IS NULL) AS INTEGER) AS max_width,
       max(error) AS error
FROM sheet_rows GROUP BY path, sheet

SELECT d.source_file, d.row_idx, d.col_idx, d.cell_text
FROM sheet_cells d
JOIN sheet_cells h
  ON h.source_file = d.source_file AND h.col_idx = d.col_idx AND h.sheet = 'Data' AND h.row_idx = 4
WHERE d.sheet = 'Data' AND d.row_idx >= 5 AND d.cell_text IS NOT NULL AND h.cell_text LIKE '%Duplicate%'

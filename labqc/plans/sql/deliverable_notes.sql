SELECT v.source_file, v.cell_text AS comment
FROM sheet_cells v
JOIN sheet_cells l
  ON l.source_file = v.source_file AND l.row_idx = v.row_idx AND l.sheet = 'Report Info' AND l.col_idx = 1
WHERE v.sheet = 'Report Info' AND v.col_idx = 2 AND l.cell_text = 'Comments' AND v.cell_text IS NOT NULL

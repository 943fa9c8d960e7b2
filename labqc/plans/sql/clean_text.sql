-- with: _cleaned_cells
SELECT source_file, sheet, row_idx, col_idx, cell_text FROM cleaned

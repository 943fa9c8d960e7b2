cleaned AS (
    SELECT source_file, sheet, row_idx, col_idx,
           replace(regexp_replace(cell_text, '\r|_x000D_', '', 'g'), chr(10), ' ') AS cell_text
    FROM sheet_cells
),

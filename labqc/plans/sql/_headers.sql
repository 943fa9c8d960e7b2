raw_headers AS (
    SELECT source_file, col_idx, regexp_replace(cell_text, '^\s+|\s+$', '', 'g') AS raw
    FROM sheet_cells WHERE sheet = 'Data' AND row_idx = 4
),
lagged AS (
    SELECT source_file, col_idx, raw,
           lag(raw, 1) OVER (PARTITION BY source_file ORDER BY col_idx) AS prev1,
           lag(raw, 2) OVER (PARTITION BY source_file ORDER BY col_idx) AS prev2
    FROM raw_headers
),
headers AS (
    SELECT source_file, col_idx,
           CASE WHEN raw = 'Date'
                THEN (CASE WHEN prev1 = 'Date' THEN prev2 || ' Date' ELSE prev1 END) || ' Date'
                ELSE raw END AS header
    FROM lagged
),

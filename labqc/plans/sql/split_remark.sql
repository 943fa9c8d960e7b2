-- with: _cleaned_cells
WITH remark_cols AS (
    SELECT source_file, col_idx FROM sheet_cells
    WHERE sheet = 'Data' AND row_idx = 4
      AND lower(regexp_replace(cell_text, '^\s+|\s+$', '', 'g')) IN ('remark', 'remarks', 'site/date')
),
remarks AS (
    SELECT c.source_file, c.row_idx, c.cell_text AS t
    FROM cleaned c JOIN remark_cols r ON r.source_file = c.source_file AND r.col_idx = c.col_idx
    WHERE c.sheet = 'Data' AND c.row_idx >= 5
),
parts AS (
    SELECT source_file, row_idx,
           CASE WHEN t LIKE '%,%' THEN regexp_extract(t, '^(.*),', 1) END AS site,
           CASE WHEN regexp_matches(t, ', .{0,11} ') THEN
               regexp_replace(
                   CASE WHEN regexp_extract(t, ', (.{0,11}) ', 1) = '' THEN regexp_extract(t, ', (.*)$', 1)
                        ELSE regexp_extract(t, ', (.{0,11}) ', 1) END,
                   '^\s+|\s+$', '', 'g')
           END AS d
    FROM remarks
)
SELECT source_file, row_idx, site,
       strftime(CASE WHEN regexp_matches(d, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(d, '%m/%d/%Y')
                     WHEN regexp_matches(d, '^\d{1,2}/\d{1,2}/\d{2}$') THEN try_strptime(d, '%m/%d/%y') END,
                '%Y%m%d') AS collection_day
FROM parts

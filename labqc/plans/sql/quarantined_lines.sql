-- with: _clean_lines
SELECT source_file, line_no,
       CASE WHEN analyte IS NULL THEN 'missing analyte' ELSE 'missing sample identity' END AS reason
FROM cl
WHERE analyte IS NULL OR (client_sample_id IS NULL AND sample_type_desc IS NULL)

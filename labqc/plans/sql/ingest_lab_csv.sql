-- with: _clean_lines
SELECT * FROM cl WHERE analyte IS NOT NULL AND NOT (client_sample_id IS NULL AND sample_type_desc IS NULL)

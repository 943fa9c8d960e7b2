SELECT source_file, line_no, sample_type_desc, client_sample_id, analyte, result
FROM lab_rows
WHERE NOT coalesce(regexp_replace(sample_type_desc, '^\s+|\s+$', '', 'g') IN @@LAB_CONTROLS@@, false)

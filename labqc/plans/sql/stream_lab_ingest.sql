-- with: _clean_lines
SELECT DISTINCT ON (source_file, line_no) source_file, line_no, client_sample_id, analyte, prep_type, result, result_value,
  unit, flag, lab_batch_id
FROM cl

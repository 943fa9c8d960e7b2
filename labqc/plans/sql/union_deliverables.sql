SELECT split_part(source_file, '.', 1) AS deliverable, analyte AS characteristic_name, result AS result_text, lab_batch_id
FROM lab_rows
UNION ALL
SELECT deliverable, characteristic_name, result_text, NULL AS lab_batch_id FROM prior_results

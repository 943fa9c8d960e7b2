SELECT source_file, line_no, client_sample_id,
       nullif(regexp_extract(client_sample_id, '[0-9]{2}[A-Z]{3}[0-9]{7}'), '') AS bottle
FROM lab_rows

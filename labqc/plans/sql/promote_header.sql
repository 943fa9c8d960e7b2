-- with: _headers
SELECT source_file, col_idx, header FROM headers

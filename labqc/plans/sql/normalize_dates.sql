-- with: _field
SELECT source_file, line_no, strftime(collection_ts, '%Y%m%d') AS collection_day,
       strftime(analysis_ts, '%Y%m%d') AS analysis_day, strftime(analysis_ts, '%H:%M:%S') AS analysis_time
FROM stamped

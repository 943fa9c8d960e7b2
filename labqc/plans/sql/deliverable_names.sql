-- with: _field
SELECT DISTINCT split_part(source_file, '.', 1) AS source_stem, CAST(year(collection_ts) AS INT) AS year,
  'TA_' || CAST(year(collection_ts) AS VARCHAR) AS name
FROM field
WHERE collection_ts IS NOT NULL

-- with: _field
WITH keyed AS (
  SELECT *, 'MTNW_' || coalesce(site, 'NA') || '_' || coalesce(strftime(collection_ts, '%Y%m%d'), 'NA') || '_T_' || coalesce(medium, 'NA') AS base_id
  FROM dated
),
acts AS (
  SELECT base_id, custody_id, event_name, notes,
    base_id || '_' || CAST(row_number() OVER (PARTITION BY base_id ORDER BY custody_id ASC NULLS LAST, event_name ASC NULLS LAST, notes ASC NULLS LAST) - 1 AS VARCHAR) AS activity_id
  FROM (SELECT DISTINCT base_id, client_sample_id AS custody_id, event_name, notes FROM keyed)
)
SELECT k.source_file, k.line_no, a.activity_id
FROM keyed k JOIN acts a ON a.base_id = k.base_id AND a.custody_id IS NOT DISTINCT FROM k.client_sample_id
  AND a.event_name IS NOT DISTINCT FROM k.event_name AND a.notes IS NOT DISTINCT FROM k.notes

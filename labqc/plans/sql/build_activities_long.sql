-- with: _field
WITH keyed AS (
  SELECT DISTINCT 'MTNW_' || coalesce(site, 'NA') AS location_id,
         'MTNW_' || coalesce(site, 'NA') || '_' || coalesce(strftime(collection_ts, '%Y%m%d'), 'NA') || '_T_' || coalesce(medium, 'NA') AS base_id,
         medium, strftime(collection_ts, '%Y%m%d') AS activity_start_date, activity_type,
         client_sample_id AS custody_id, event_name, notes
  FROM dated
)
SELECT base_id || '_' || CAST(row_number() OVER (PARTITION BY base_id ORDER BY custody_id ASC NULLS LAST, event_name ASC NULLS LAST, notes ASC NULLS LAST) - 1 AS VARCHAR) AS activity_id,
  location_id, activity_type, medium, activity_start_date, event_name AS additional_location_info,
  custody_id, notes AS activity_comment
FROM keyed

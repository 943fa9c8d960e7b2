-- with: _field
WITH acts AS (
  SELECT DISTINCT 'MTNW_' || coalesce(site, 'NA') || '_' || coalesce(strftime(collection_ts, '%Y%m%d'), 'NA') || '_T_' || coalesce(medium, 'NA') || '_0' AS activity_id
  FROM dated
),
ids AS (
  SELECT DISTINCT nullif(regexp_extract(activity_id, '_([[:alpha:]]+)_', 1), '') AS park_code,
    nullif(regexp_extract(activity_id, '^(.*)_\d{8}', 1), '') AS location_id
  FROM acts
)
SELECT i.location_id, i.park_code, s.alias AS location_name, s.latitude, s.longitude, s.huc8 AS huc8_code,
  s.huc12 AS huc12_code, s.state_code, s.county_name AS county_code, 'River/Stream' AS location_type,
  'GPS-Unspecified' AS lat_lon_method, 'NAD83' AS lat_lon_datum
FROM ids i LEFT JOIN site_list s ON s.site_name = CASE WHEN contains(i.location_id, '_') THEN regexp_extract(i.location_id, '^[^_]*_(.*)$', 1) END

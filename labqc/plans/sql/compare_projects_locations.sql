-- with: _field
WITH ids AS (
  SELECT DISTINCT 'MTNW_' || coalesce(site, 'NA') AS location_id FROM dated
),
sites AS (
  SELECT i.location_id, nullif(regexp_extract(i.location_id || '_', '_([[:alpha:]]+)_', 1), '') AS park_code, s.*
  FROM ids i LEFT JOIN site_list s ON s.site_name = regexp_extract(i.location_id, '^[^_]*_(.*)$', 1)
),
new_cells AS (
  SELECT 'Projects' AS table_name, project_id AS record_id, unnest([
    {'name': 'org_code', 'value': org_code}, {'name': 'project_name', 'value': project_name}, {'name': 'project_description', 'value': project_description},
    {'name': 'design_sampling_summary', 'value': design_sampling_summary}, {'name': 'study_area_description', 'value': study_area_description},
    {'name': 'project_start_date', 'value': CAST(project_start_date AS VARCHAR)}]) AS cell
  FROM project_list
  UNION ALL
  SELECT 'Locations', location_id, unnest([
    {'name': 'park_code', 'value': park_code}, {'name': 'location_name', 'value': alias}, {'name': 'latitude', 'value': CAST(latitude AS VARCHAR)},
    {'name': 'longitude', 'value': CAST(longitude AS VARCHAR)}, {'name': 'huc8_code', 'value': huc8}, {'name': 'huc12_code', 'value': huc12}, {'name': 'state_code', 'value': state_code},
    {'name': 'county_code', 'value': county_name}, {'name': 'location_type', 'value': 'River/Stream'}, {'name': 'lat_lon_method', 'value': 'GPS-Unspecified'}, {'name': 'lat_lon_datum', 'value': 'NAD83'}])
  FROM sites
),
old_cells AS (
  SELECT 'Projects' AS table_name, project_id AS record_id, unnest([
    {'name': 'org_code', 'value': org_code}, {'name': 'project_name', 'value': project_name}, {'name': 'project_description', 'value': project_description},
    {'name': 'design_sampling_summary', 'value': design_sampling_summary}, {'name': 'study_area_description', 'value': study_area_description},
    {'name': 'project_start_date', 'value': CAST(CAST(coalesce(try_strptime(project_start_date, '%m/%d/%Y'), try_strptime(project_start_date, '%Y-%m-%d')) AS DATE) AS VARCHAR)}]) AS cell
  FROM prior_projects
  UNION ALL
  SELECT 'Locations', location_id, unnest([
    {'name': 'park_code', 'value': park_code}, {'name': 'location_name', 'value': location_name}, {'name': 'latitude', 'value': CAST(latitude AS VARCHAR)},
    {'name': 'longitude', 'value': CAST(longitude AS VARCHAR)}, {'name': 'huc8_code', 'value': huc8_code}, {'name': 'huc12_code', 'value': huc12_code}, {'name': 'state_code', 'value': state_code},
    {'name': 'county_code', 'value': county_code}, {'name': 'location_type', 'value': location_type}, {'name': 'lat_lon_method', 'value': lat_lon_method}, {'name': 'lat_lon_datum', 'value': lat_lon_datum}])
  FROM prior_locations
),
joined AS (
  SELECT coalesce(n.table_name, o.table_name) AS table_name, coalesce(n.record_id, o.record_id) AS record_id,
    coalesce(n.cell.name, o.cell.name) AS column_name, o.cell.value AS old_value, n.cell.value AS new_value,
    o.record_id IS NOT NULL AS in_old, n.record_id IS NOT NULL AS in_new
  FROM old_cells o FULL JOIN new_cells n ON n.table_name = o.table_name AND n.record_id = o.record_id AND n.cell.name = o.cell.name
)
SELECT table_name, record_id, column_name, old_value, new_value FROM joined
WHERE in_old AND in_new AND replace(lower(old_value), chr(13) || chr(13) || chr(10), chr(13) || chr(10)) IS DISTINCT FROM lower(new_value)
UNION ALL
SELECT DISTINCT table_name, record_id, CASE table_name WHEN 'Projects' THEN 'project_id' ELSE 'location_id' END,
  CASE WHEN in_old THEN record_id END, CASE WHEN in_new THEN record_id END
FROM joined WHERE record_id IS NOT NULL AND NOT (in_old AND in_new) AND (in_new OR table_name = 'Projects')

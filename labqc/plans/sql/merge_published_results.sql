-- with: _field, _measurements
WITH keyed AS (
  SELECT *, 'MTNW_' || coalesce(site, 'NA') || '_' || coalesce(strftime(collection_ts, '%Y%m%d'), 'NA') || '_T_' || coalesce(medium, 'NA') AS base_id,
    regexp_replace(source_file, '_rev\d+\.csv$', '.csv') AS job,
    coalesce(try_cast(regexp_extract(source_file, '_rev(\d+)\.csv$', 1) AS INT), 0) AS revision
  FROM meas
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY base_id ORDER BY client_sample_id ASC NULLS LAST, event_name ASC NULLS LAST, notes ASC NULLS LAST) - 1 AS n
  FROM keyed
),
latest AS (
  SELECT regexp_replace(source_file, '_rev\d+\.csv$', '.csv') AS job,
    max(coalesce(try_cast(regexp_extract(source_file, '_rev(\d+)\.csv$', 1) AS INT), 0)) AS revision
  FROM lab_rows GROUP BY 1
),
fresh AS (
  SELECT DISTINCT upper(base_id || '_' || n) AS activity_id, upper(characteristic_name) AS characteristic_name, filtered_fraction,
    condition, result_value, source_file, line_no
  FROM ranked JOIN latest USING (job, revision)
)
SELECT *, 'new' AS origin FROM fresh
UNION ALL
SELECT upper(activity_id), upper(characteristic_name), filtered_fraction, result_detection_condition, try_cast(result_text AS DOUBLE), NULL, NULL, 'prior'
FROM prior_results p
WHERE NOT EXISTS (FROM fresh f WHERE f.activity_id = upper(p.activity_id) AND f.characteristic_name = upper(p.characteristic_name)
  AND f.filtered_fraction = p.filtered_fraction)

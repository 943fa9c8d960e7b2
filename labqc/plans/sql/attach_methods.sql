WITH f AS (
  SELECT *,
    CASE WHEN matrix = 'Solid' THEN 'Sediment' ELSE matrix END AS medium,
    CASE WHEN analyte = 'Percent Moisture' THEN 'Moisture content' ELSE analyte END AS characteristic_name,
    CASE WHEN prep_type = 'Total/NA' THEN 'Total' ELSE prep_type END AS filtered_fraction
  FROM lab_rows
  WHERE NOT coalesce(regexp_replace(sample_type_desc, '^\s+|\s+$', '', 'g') IN @@LAB_CONTROLS@@, false)
)
SELECT f.source_file, f.line_no, m.equis_method AS analytical_method_id
FROM f LEFT JOIN method_map m ON lower(m.analyte) = lower(f.characteristic_name) AND lower(m.matrix) = lower(f.medium)
  AND lower(m.prep_type) = lower(f.filtered_fraction) AND lower(m.analysis_method) = lower(f.analysis_method)

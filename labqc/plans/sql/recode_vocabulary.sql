SELECT source_file, line_no,
  CASE WHEN matrix = 'Solid' THEN 'Sediment' ELSE matrix END AS medium,
  CASE WHEN analyte = 'Percent Moisture' THEN 'Moisture content' ELSE analyte END AS characteristic_name,
  CASE WHEN prep_type = 'Total/NA' THEN 'Total' ELSE prep_type END AS filtered_fraction
FROM lab_rows

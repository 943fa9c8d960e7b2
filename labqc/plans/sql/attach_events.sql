WITH field AS (
  SELECT *, nullif(regexp_extract(client_sample_id, '[0-9]{2}[A-Z]{3}[0-9]{7}'), '') AS bottle
  FROM lab_rows
  WHERE NOT coalesce(regexp_replace(sample_type_desc, '^\s+|\s+$', '', 'g') IN @@LAB_CONTROLS@@, false)
),
xw AS (
  SELECT e.event_id, b.sample_number, e.event_name, e.notes
  FROM field_events e LEFT JOIN event_bottles b ON e.event_id = b.event_id
)
SELECT f.source_file, f.line_no, f.bottle, x.event_id, x.event_name, x.notes
FROM field f LEFT JOIN xw x ON x.sample_number = f.bottle

rules AS (
  SELECT rule_idx, name FROM (VALUES (1, 'Arsenic'), (2, 'Barium'), (3, 'Cadmium'), (4, 'Copper'),
    (5, 'Lead'), (6, 'Selenium'), (7, 'Silver'), (8, 'Zinc')) t(rule_idx, name)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no, event_id, uid) AS copy_no FROM meas
),
roles AS (
  SELECT n.*, r.rule_idx, CASE WHEN n.filtered_fraction = 'Dissolved' THEN 'part' ELSE 'whole' END AS role,
    CASE WHEN n.filtered_fraction = 'Dissolved' THEN 'Total' ELSE 'Dissolved' END AS other_fraction
  FROM numbered n JOIN rules r ON r.name = n.characteristic_name
  WHERE n.medium = 'Water' AND n.bottle IS NOT NULL AND n.filtered_fraction IN ('Dissolved', 'Total')
)

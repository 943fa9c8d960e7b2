-- with: _field
WITH pieces AS (
  SELECT event_name, characteristic_name, filtered_fraction, unnest(string_split(flag, ' ')) AS lab_flag
  FROM dated WHERE flag IS NOT NULL
),
codes AS (
  SELECT DISTINCT p.event_name, p.characteristic_name, p.filtered_fraction, c.code
  FROM pieces p
  JOIN (SELECT lab_flag, unnest(string_split(std_flags, ', ')) AS code FROM flag_map WHERE std_flags IS NOT NULL) c
    ON c.lab_flag = p.lab_flag
  WHERE p.lab_flag <> '' AND c.code <> 'J-R'
),
keyed AS (
  SELECT event_name, characteristic_name, filtered_fraction, string_agg(code, ', ' ORDER BY code) AS source_flags
  FROM codes GROUP BY ALL
)
SELECT d.source_file, d.line_no, k.source_flags
FROM dated d LEFT JOIN keyed k ON k.event_name IS NOT DISTINCT FROM d.event_name
  AND k.characteristic_name IS NOT DISTINCT FROM d.characteristic_name AND k.filtered_fraction IS NOT DISTINCT FROM d.filtered_fraction

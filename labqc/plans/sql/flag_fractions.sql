-- with: _field, _measurements, _fraction_roles
WITH occ AS (
  SELECT *, row_number() OVER (PARTITION BY bottle, rule_idx, role
    ORDER BY lab_batch_id ASC NULLS LAST, source_file, line_no, event_id, uid, copy_no) AS occ FROM roles
),
pairs AS (
  SELECT p.bottle, p.rule_idx, p.occ, p.characteristic_name AS name,
    CASE WHEN p.result_value - w.result_value > w.lql THEN 1
         WHEN p.condition = @@QUANTIFIED@@ AND w.condition <> @@QUANTIFIED@@ THEN 2
         WHEN p.condition = @@BELOW_QUANT@@ AND w.condition = @@NOT_DETECTED@@ THEN 3 END AS rnk
  FROM occ p JOIN occ w ON p.role = 'part' AND w.role = 'whole' AND p.bottle = w.bottle AND p.rule_idx = w.rule_idx AND p.occ = w.occ
),
msgs AS (
  SELECT bottle, rule_idx, occ,
    CASE rnk WHEN 1 THEN @@PART_EXCEEDS_A@@ WHEN 2 THEN @@WHOLE_UNQUANTIFIED_A@@ ELSE @@WHOLE_UNDETECTED_A@@ END
      || name || ', Dissolved' ||
    CASE rnk WHEN 1 THEN @@PART_EXCEEDS_B@@ WHEN 2 THEN @@WHOLE_UNQUANTIFIED_B@@ ELSE @@WHOLE_UNDETECTED_B@@ END
      || name || ', Total' ||
    CASE rnk WHEN 1 THEN @@PART_EXCEEDS_C@@ WHEN 2 THEN @@WHOLE_UNQUANTIFIED_C@@ ELSE @@WHOLE_UNDETECTED_C@@ END AS msg
  FROM pairs WHERE rnk IS NOT NULL
),
labels AS (
  SELECT o.source_file, o.line_no, o.event_id, o.uid, o.copy_no,
    string_agg(m.msg, '' ORDER BY CASE o.role WHEN 'whole' THEN 0 ELSE 1 END, o.rule_idx) AS flag
  FROM occ o JOIN msgs m ON m.bottle = o.bottle AND m.rule_idx = o.rule_idx AND m.occ = o.occ
  GROUP BY ALL
)
SELECT n.source_file, n.line_no, n.bottle, n.characteristic_name, n.filtered_fraction, coalesce(l.flag, '') AS fraction_flag
FROM numbered n LEFT JOIN labels l ON l.source_file = n.source_file AND l.line_no = n.line_no
  AND l.event_id = n.event_id AND l.uid = n.uid AND l.copy_no = n.copy_no

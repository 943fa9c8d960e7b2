d AS (
  SELECT DISTINCT source_file, line_no, event_id, uid, event_name, parent_event, activity_type,
         characteristic_name, filtered_fraction, medium, result_value, condition, lql, group_name
  FROM meas
),
rpairs AS (
  SELECT p.source_file AS p_sf, p.line_no AS p_ln, p.event_id AS p_ev, p.uid AS p_uid,
         r.source_file AS r_sf, r.line_no AS r_ln, r.event_id AS r_ev, r.uid AS r_uid,
         p.characteristic_name, p.result_value AS a, r.result_value AS b, p.condition AS pc, r.condition AS rc,
         p.lql AS p_lql, r.lql AS r_lql, p.group_name AS grp,
         CASE WHEN (p.result_value + r.result_value) / 2 = 0
              THEN CASE WHEN p.result_value - r.result_value <> 0 THEN 'inf'::DOUBLE END
              ELSE abs((p.result_value - r.result_value) / ((p.result_value + r.result_value) / 2) * 100) END AS rpd
  FROM d r JOIN d p
    ON r.activity_type = @@FIELD_REPLICATE@@ AND p.event_name = r.parent_event
   AND p.characteristic_name = r.characteristic_name AND p.filtered_fraction = r.filtered_fraction AND p.medium = r.medium
)

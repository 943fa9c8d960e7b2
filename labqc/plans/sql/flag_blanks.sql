-- with: _field, _measurements
WITH d AS (
  SELECT DISTINCT source_file, line_no, event_id, uid, event_name, parent_event, activity_type,
         characteristic_name, filtered_fraction, medium, result_value, condition
  FROM meas
),
pairs AS (
  SELECT b.source_file AS b_sf, b.line_no AS b_ln, b.event_id AS b_ev, b.uid AS b_uid,
         s.source_file AS s_sf, s.line_no AS s_ln, s.event_id AS s_ev, s.uid AS s_uid,
         CASE WHEN b.condition = @@BELOW_QUANT@@ THEN 1
              WHEN b.condition = @@QUANTIFIED@@ AND s.condition <> @@QUANTIFIED@@ THEN 2
              WHEN b.condition = @@QUANTIFIED@@ AND s.result_value < 5 * b.result_value THEN 3
              WHEN b.condition = @@QUANTIFIED@@ THEN 4 END AS rnk
  FROM d b JOIN d s
    ON b.activity_type = @@FIELD_BLANK@@ AND s.event_name = b.parent_event
   AND s.characteristic_name = b.characteristic_name AND s.filtered_fraction = b.filtered_fraction AND s.medium = b.medium
),
members AS (
  SELECT DISTINCT sf, ln, ev, uid, rnk FROM (
    SELECT b_sf AS sf, b_ln AS ln, b_ev AS ev, b_uid AS uid, rnk FROM pairs
    UNION ALL SELECT s_sf, s_ln, s_ev, s_uid, rnk FROM pairs
  ) WHERE rnk IS NOT NULL
),
labels AS (
  SELECT sf, ln, ev, uid, string_agg(CASE rnk WHEN 1 THEN @@BLANK_TRACE@@ WHEN 2 THEN @@BLANK_ONLY@@
      WHEN 3 THEN @@BLANK_UNDER_5X@@ ELSE @@BLANK_OVER_5X@@ END, '' ORDER BY rnk) AS flag
  FROM members GROUP BY sf, ln, ev, uid
)
SELECT m.source_file, m.line_no, m.event_name, m.characteristic_name, m.filtered_fraction,
       coalesce(l.flag, '') AS blank_flag
FROM meas m LEFT JOIN labels l ON l.sf = m.source_file AND l.ln = m.line_no AND l.ev = m.event_id AND l.uid = m.uid

-- with: _field, _measurements, _replicate_pairs
WITH ranked AS (
  SELECT *, CASE
    WHEN pc = @@QUANTIFIED@@ AND rc = @@QUANTIFIED@@ AND rpd > 15 AND NOT coalesce(grp IN ('Metal', 'Nutrient'), false) THEN 1
    WHEN pc = @@QUANTIFIED@@ AND rc = @@QUANTIFIED@@ AND rpd > 30 AND grp = 'Metal' THEN 2
    WHEN pc = @@QUANTIFIED@@ AND rc = @@QUANTIFIED@@ AND rpd > 30 AND grp = 'Nutrient' THEN 3
    WHEN (a IS NULL AND b > 2 * r_lql) OR (b IS NULL AND a > 2 * p_lql) THEN 4
    WHEN (pc = @@NOT_DETECTED@@ AND rc = @@BELOW_QUANT@@) OR (pc = @@BELOW_QUANT@@ AND rc = @@NOT_DETECTED@@) THEN 5
  END AS rnk
  FROM rpairs
),
members AS (
  SELECT DISTINCT sf, ln, ev, uid, rnk FROM (
    SELECT p_sf AS sf, p_ln AS ln, p_ev AS ev, p_uid AS uid, rnk FROM ranked
    UNION ALL SELECT r_sf, r_ln, r_ev, r_uid, rnk FROM ranked
  ) WHERE rnk IS NOT NULL
),
labels AS (
  SELECT sf, ln, ev, uid, string_agg(CASE rnk WHEN 1 THEN @@RPD_OTHER@@ WHEN 2 THEN @@RPD_METAL@@
      WHEN 3 THEN @@RPD_NUTRIENT@@ WHEN 4 THEN @@ONE_QUANTIFIED@@ ELSE @@ONE_DETECTED@@ END, '' ORDER BY rnk) AS flag
  FROM members GROUP BY sf, ln, ev, uid
)
SELECT m.source_file, m.line_no, m.event_name, m.characteristic_name, m.filtered_fraction, m.medium,
       coalesce(l.flag, '') AS dup_flag
FROM meas m LEFT JOIN labels l ON l.sf = m.source_file AND l.ln = m.line_no AND l.ev = m.event_id AND l.uid = m.uid

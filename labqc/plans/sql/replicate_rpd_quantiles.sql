-- with: _field, _measurements, _replicate_pairs
WITH line_pairs AS (
  SELECT x.characteristic_name, x.rpd,
         row_number() OVER (PARTITION BY x.characteristic_name ORDER BY x.rpd) AS place,
         count(*) OVER (PARTITION BY x.characteristic_name) AS n
  FROM rpairs x
  JOIN meas p ON p.source_file = p_sf AND p.line_no = p_ln AND p.event_id = p_ev AND p.uid = p_uid
  JOIN meas r ON r.source_file = r_sf AND r.line_no = r_ln AND r.event_id = r_ev AND r.uid = r_uid
  WHERE pc = @@QUANTIFIED@@ AND rc = @@QUANTIFIED@@ AND isfinite(x.rpd)
)
SELECT characteristic_name, max(n) AS n,
       min(rpd) FILTER (WHERE 100 * place >= 50 * n) AS p50,
       min(rpd) FILTER (WHERE 100 * place >= 90 * n) AS p90
FROM line_pairs GROUP BY characteristic_name

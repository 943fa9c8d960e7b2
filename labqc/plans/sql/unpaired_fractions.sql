-- with: _field, _measurements, _fraction_roles
WITH per_rule AS (
  SELECT bottle, rule_idx, max(CASE WHEN role = 'part' THEN 1 ELSE 0 END) AS has_part,
         max(CASE WHEN role = 'whole' THEN 1 ELSE 0 END) AS has_whole
  FROM roles GROUP BY bottle, rule_idx
)
SELECT DISTINCT r.bottle, r.characteristic_name, r.other_fraction AS missing_side
FROM roles r JOIN per_rule p ON p.bottle = r.bottle AND p.rule_idx = r.rule_idx
WHERE p.has_part + p.has_whole = 1

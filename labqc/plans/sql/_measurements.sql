uf AS (SELECT *, row_number() OVER () AS uid FROM unit_factors),
conv AS (
  SELECT d.*, u.group_name, u.final_value_units AS result_unit, coalesce(u.uid, 0) AS uid,
    CASE WHEN isnan(try_cast(d.result AS DOUBLE)) THEN NULL ELSE try_cast(d.result AS DOUBLE) END AS raw_value,
    u.conversion, u.operation, u.factor,
    coalesce(regexp_replace(d.result, '^\s+|\s+$', '', 'g') = 'ND', false) AS is_nd
  FROM dated d
  LEFT JOIN uf u ON u.result_value_units = d.unit AND u.medium = d.medium
    AND u.sample_fraction = d.filtered_fraction AND u.parameter_name = d.characteristic_name
),
converted AS (
  SELECT *,
    CASE WHEN conversion = 'Yes' AND operation = '*' THEN raw_value * factor
         WHEN conversion = 'Yes' AND operation = '/' THEN raw_value / factor ELSE raw_value END AS value,
    CASE WHEN conversion = 'Yes' AND operation = '*' THEN low_limit * factor
         WHEN conversion = 'Yes' AND operation = '/' THEN low_limit / factor ELSE low_limit END AS mdl,
    CASE WHEN conversion = 'Yes' AND operation = '*' THEN high_limit * factor
         WHEN conversion = 'Yes' AND operation = '/' THEN high_limit / factor ELSE high_limit END AS lql
  FROM conv
),
classified AS (
  SELECT *,
    CASE WHEN is_nd OR value < mdl - @@TOL@@ THEN @@NOT_DETECTED@@
         WHEN value < lql - @@TOL@@ THEN @@BELOW_QUANT@@ ELSE @@QUANTIFIED@@ END AS condition
  FROM converted
),
meas AS (
  SELECT *, CASE WHEN condition = @@QUANTIFIED@@ THEN value END AS result_value FROM classified
)

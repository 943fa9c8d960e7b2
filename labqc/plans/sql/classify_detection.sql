WITH r AS (
  SELECT *,
    CASE WHEN matrix = 'Solid' THEN 'Sediment' ELSE matrix END AS medium,
    CASE WHEN analyte = 'Percent Moisture' THEN 'Moisture content' ELSE analyte END AS characteristic_name,
    CASE WHEN prep_type = 'Total/NA' THEN 'Total' ELSE prep_type END AS filtered_fraction,
    CASE WHEN isnan(try_cast(result AS DOUBLE)) THEN NULL ELSE try_cast(result AS DOUBLE) END AS raw_value,
    coalesce(regexp_replace(result, '^\s+|\s+$', '', 'g') = 'ND', false) AS is_nd
  FROM lab_rows
),
c AS (
  SELECT r.*,
    CASE WHEN u.conversion = 'Yes' AND u.operation = '*' THEN raw_value * u.factor
         WHEN u.conversion = 'Yes' AND u.operation = '/' THEN raw_value / u.factor ELSE raw_value END AS value,
    CASE WHEN u.conversion = 'Yes' AND u.operation = '*' THEN low_limit * u.factor
         WHEN u.conversion = 'Yes' AND u.operation = '/' THEN low_limit / u.factor ELSE low_limit END AS mdl,
    CASE WHEN u.conversion = 'Yes' AND u.operation = '*' THEN high_limit * u.factor
         WHEN u.conversion = 'Yes' AND u.operation = '/' THEN high_limit / u.factor ELSE high_limit END AS lql
  FROM r LEFT JOIN unit_factors u ON u.result_value_units = r.unit AND u.medium = r.medium
    AND u.sample_fraction = r.filtered_fraction AND u.parameter_name = r.characteristic_name
),
k AS (
  SELECT *, CASE WHEN is_nd OR value < mdl - @@TOL@@ THEN @@NOT_DETECTED@@
                 WHEN value < lql - @@TOL@@ THEN @@BELOW_QUANT@@ ELSE @@QUANTIFIED@@ END AS condition
  FROM c
)
SELECT source_file, line_no, condition,
  CASE WHEN condition = @@QUANTIFIED@@ THEN value END AS result_value,
  CASE WHEN value < mdl - @@TOL@@ THEN @@BELOW_MDL_HEAD@@ || CAST(value AS VARCHAR) || @@BELOW_MDL_TAIL@@
       WHEN value < lql - @@TOL@@ THEN @@BELOW_LQL_HEAD@@ || CAST(value AS VARCHAR) || @@BELOW_LQL_TAIL@@ END AS comment
FROM k

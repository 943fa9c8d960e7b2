cl AS (
  SELECT source_file, split_part(source_file, '.', 1) AS source_stem, line_no,
    CASE WHEN regexp_replace(sample_type_desc, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(sample_type_desc, '^\s+|\s+$', '', 'g') END AS sample_type_desc,
    CASE WHEN regexp_replace(client_sample_id, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(client_sample_id, '^\s+|\s+$', '', 'g') END AS client_sample_id,
    CASE WHEN regexp_replace(lab_sample_id, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(lab_sample_id, '^\s+|\s+$', '', 'g') END AS lab_sample_id,
    CASE WHEN regexp_replace(collection_date, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(collection_date, '^\s+|\s+$', '', 'g') END AS collection_date,
    CASE WHEN regexp_replace(analysis_date, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(analysis_date, '^\s+|\s+$', '', 'g') END AS analysis_date,
    CASE WHEN regexp_replace(matrix, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(matrix, '^\s+|\s+$', '', 'g') END AS matrix,
    CASE WHEN regexp_replace(analyte, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(analyte, '^\s+|\s+$', '', 'g') END AS analyte,
    CASE WHEN regexp_replace(prep_type, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(prep_type, '^\s+|\s+$', '', 'g') END AS prep_type,
    CASE WHEN regexp_replace(analysis_method, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(analysis_method, '^\s+|\s+$', '', 'g') END AS analysis_method,
    CASE WHEN regexp_replace(result, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(result, '^\s+|\s+$', '', 'g') END AS result,
    CASE WHEN isnan(try_cast(result AS DOUBLE)) THEN NULL ELSE try_cast(result AS DOUBLE) END AS result_value,
    CASE WHEN regexp_replace(unit, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(unit, '^\s+|\s+$', '', 'g') END AS unit,
    low_limit, high_limit,
    CASE WHEN regexp_replace(flag, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(flag, '^\s+|\s+$', '', 'g') END AS flag,
    CASE WHEN regexp_replace(lab_batch_id, '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(lab_batch_id, '^\s+|\s+$', '', 'g') END AS lab_batch_id
  FROM lab_rows
)

WITH t AS (
  SELECT *, regexp_replace(source_file, '_rev(\d+)(\.csv)$', '\2') AS job,
    CASE WHEN regexp_matches(source_file, '_rev(\d+)(\.csv)$') THEN CAST(regexp_extract(source_file, '_rev(\d+)(\.csv)$', 1) AS INT) ELSE 0 END AS revision
  FROM lab_rows
)
SELECT job, revision, source_file, line_no, client_sample_id, analyte, prep_type, result, lab_batch_id
FROM t WHERE (job, revision) IN (SELECT job, max(revision) FROM t GROUP BY job)

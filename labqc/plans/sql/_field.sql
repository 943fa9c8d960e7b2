trimmed_dates AS (
  SELECT *, regexp_replace(collection_date, '^\s+|\s+$', '', 'g') AS _ct,
         regexp_replace(analysis_date, '^\s+|\s+$', '', 'g') AS _at
  FROM lab_rows
),
stamped AS (
  SELECT *,
    CASE WHEN regexp_matches(_ct, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) (\d{1,2}):(\d{2})$') THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d',
           CASE WHEN length(regexp_extract(_ct, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3)) = 4 THEN try_cast(regexp_extract(_ct, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3) AS INT)
                WHEN try_cast(regexp_extract(_ct, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3) AS INT) >= 69 THEN 1900 + try_cast(regexp_extract(_ct, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3) AS INT)
                ELSE 2000 + try_cast(regexp_extract(_ct, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3) AS INT) END,
           try_cast(regexp_extract(_ct, '^(\d{1,2})/', 1) AS INT), try_cast(regexp_extract(_ct, '^\d{1,2}/(\d{1,2})/', 1) AS INT),
           try_cast(regexp_extract(_ct, ' (\d{1,2}):(\d{2})$', 1) AS INT), try_cast(regexp_extract(_ct, ' (\d{1,2}):(\d{2})$', 2) AS INT)), '%Y-%m-%d %H:%M')
         WHEN regexp_matches(_ct, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})$') THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d',
           try_cast(regexp_extract(_ct, '^(\d{4})-', 1) AS INT), try_cast(regexp_extract(_ct, '^\d{4}-(\d{1,2})-', 1) AS INT),
           try_cast(regexp_extract(_ct, '^\d{4}-\d{1,2}-(\d{1,2}) ', 1) AS INT),
           try_cast(regexp_extract(_ct, ' (\d{1,2}):(\d{2})$', 1) AS INT), try_cast(regexp_extract(_ct, ' (\d{1,2}):(\d{2})$', 2) AS INT)), '%Y-%m-%d %H:%M')
    END AS collection_ts,
    CASE WHEN regexp_matches(_at, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) (\d{1,2}):(\d{2})$') THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d',
           CASE WHEN length(regexp_extract(_at, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3)) = 4 THEN try_cast(regexp_extract(_at, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3) AS INT)
                WHEN try_cast(regexp_extract(_at, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3) AS INT) >= 69 THEN 1900 + try_cast(regexp_extract(_at, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3) AS INT)
                ELSE 2000 + try_cast(regexp_extract(_at, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) ', 3) AS INT) END,
           try_cast(regexp_extract(_at, '^(\d{1,2})/', 1) AS INT), try_cast(regexp_extract(_at, '^\d{1,2}/(\d{1,2})/', 1) AS INT),
           try_cast(regexp_extract(_at, ' (\d{1,2}):(\d{2})$', 1) AS INT), try_cast(regexp_extract(_at, ' (\d{1,2}):(\d{2})$', 2) AS INT)), '%Y-%m-%d %H:%M')
         WHEN regexp_matches(_at, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})$') THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d',
           try_cast(regexp_extract(_at, '^(\d{4})-', 1) AS INT), try_cast(regexp_extract(_at, '^\d{4}-(\d{1,2})-', 1) AS INT),
           try_cast(regexp_extract(_at, '^\d{4}-\d{1,2}-(\d{1,2}) ', 1) AS INT),
           try_cast(regexp_extract(_at, ' (\d{1,2}):(\d{2})$', 1) AS INT), try_cast(regexp_extract(_at, ' (\d{1,2}):(\d{2})$', 2) AS INT)), '%Y-%m-%d %H:%M')
    END AS analysis_ts
  FROM trimmed_dates
),
field AS (
  SELECT * FROM stamped
  WHERE NOT coalesce(regexp_replace(sample_type_desc, '^\s+|\s+$', '', 'g') IN @@LAB_CONTROLS@@, false)
),
xw AS (
  SELECT e.event_id, b.sample_number, e.event_name, e.notes
  FROM field_events e LEFT JOIN event_bottles b ON e.event_id = b.event_id
),
linked AS (
  SELECT f.*, x.event_id, x.event_name, x.notes,
         nullif(regexp_extract(f.client_sample_id, '[0-9]{2}[A-Z]{3}[0-9]{7}'), '') AS bottle
  FROM field f
  JOIN xw x ON x.sample_number = nullif(regexp_extract(f.client_sample_id, '[0-9]{2}[A-Z]{3}[0-9]{7}'), '')
),
recoded AS (
  SELECT *,
    CASE WHEN matrix = 'Solid' THEN 'Sediment' ELSE matrix END AS medium,
    CASE WHEN analyte = 'Percent Moisture' THEN 'Moisture content' ELSE analyte END AS characteristic_name,
    CASE WHEN prep_type = 'Total/NA' THEN 'Total' ELSE prep_type END AS filtered_fraction,
    nullif(regexp_extract(event_name, '(?i)[a-z]*_[a-z0-9]*'), '') AS site,
    regexp_replace(event_name, '(_FD_W|_FB_W)$', '') AS parent_event,
    CASE WHEN ends_with(event_name, '_FD_W') THEN @@FIELD_REPLICATE@@
         WHEN ends_with(event_name, '_FB_W') THEN @@FIELD_BLANK@@ ELSE @@ROUTINE@@ END AS activity_type,
    1 AS _recoded
  FROM linked
),
dated AS (SELECT * FROM recoded)

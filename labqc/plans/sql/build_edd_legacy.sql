-- with: _field
WITH legacy AS (
  SELECT DISTINCT custody_id AS sample_number, additional_location_info AS event_name, activity_comment AS notes
  FROM prior_results WHERE lab_id = 'TESTAMC_AZ'
),
keyed AS (
  SELECT client_sample_id, event_name, notes, strftime(collection_ts, '%Y%m%d') AS day,
    CASE WHEN matrix = 'Solid' THEN 'Sediment' ELSE matrix END AS medium,
    'MTNW_' || coalesce(nullif(regexp_extract(event_name, '(?i)[a-z]*_[a-z0-9]*'), ''), 'NA') AS location_id
  FROM field JOIN legacy ON sample_number = client_sample_id WHERE collection_ts < TIMESTAMP '2020-01-01'
),
counted AS (
  SELECT *, location_id || '_' || day || '_T_' || coalesce(medium, 'NA') AS base_id, count(*) AS n_results FROM keyed GROUP BY ALL
)
SELECT base_id || '_' || (row_number() OVER (PARTITION BY base_id ORDER BY client_sample_id, event_name NULLS LAST, notes NULLS LAST) - 1) AS activity_id,
  location_id, CASE WHEN ends_with(event_name, '_FD_W') THEN @@FIELD_REPLICATE@@
    WHEN ends_with(event_name, '_FB_W') THEN @@FIELD_BLANK@@ ELSE @@ROUTINE@@ END AS activity_type,
  medium, day AS activity_start_date, event_name AS additional_location_info, client_sample_id AS custody_id, notes AS activity_comment, n_results
FROM counted

WITH r AS (
  SELECT deliverable, upper(activity_id) AS activity_id, upper(characteristic_name) AS characteristic_name, filtered_fraction,
    activity_type, medium, custody_id, additional_location_info,
    CASE WHEN result_detection_condition = @@QUANTIFIED@@ THEN try_cast(result_text AS DOUBLE) IS NULL
         ELSE result_text IS NOT NULL END AS wrong
  FROM prior_results
)
SELECT deliverable, 'activity_conflict' AS rule, activity_id, NULL AS characteristic_name, NULL AS filtered_fraction, count(*) AS n_rows
FROM r GROUP BY deliverable, activity_id
HAVING count(DISTINCT (activity_type, medium, custody_id, additional_location_info)) > 1
UNION ALL
SELECT deliverable, 'repeated_result', activity_id, characteristic_name, filtered_fraction, count(*)
FROM r GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT deliverable, 'value_conflict', activity_id, characteristic_name, filtered_fraction, count(*)
FROM r WHERE wrong GROUP BY ALL

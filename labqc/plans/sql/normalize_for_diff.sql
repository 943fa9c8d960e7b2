SELECT upper(activity_id) AS activity_id, upper(characteristic_name) AS characteristic_name, filtered_fraction,
  regexp_replace(activity_comment, '^\s+|\s+$', '', 'g') AS activity_comment, result_text
FROM prior_results

SELECT activity_id, activity_type, characteristic_name, filtered_fraction, result_text, result_detection_condition,
  result_qualifier, method_detection_limit, lower_quantification_limit, result_comment
FROM prior_results

SELECT activity_id, characteristic_name, filtered_fraction, result_comment
FROM prior_results WHERE contains(result_comment, 'Note from lab')
